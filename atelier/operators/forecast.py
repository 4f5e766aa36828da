"""Monthly maintenance costs ahead, by a method that has to prove itself on the past.

Costs of a type move around a level that drifts slowly, with single months far
above it. The level is taken as the mean over several views of it, the means and
medians of its last months. That is used only if it would have been nearer to the
truth than the plain mean of the last twelve months: both are tried from each month
of the last year, as if it were today, against what the months after it cost.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Views of a type's level: the mean or median of so many last months.
VIEWS = tuple((how, months) for how in ("mean", "median") for months in (3, 6, 12, 24))


def monthly_costs(interventions: DataFrame, orders: DataFrame, equipment: DataFrame, before: _dt.date) -> DataFrame:
    """Cost per equipment type and month for interventions started before ``before``: (equipment_type, month, cost).

    Every type has a row for each month from the first one with any cost on, 0 if
    it had none. Costs are summed per order and month before the joins.
    """
    month = F.trunc("started_at", "month").alias("month")
    costed = interventions.where((F.col("started_at") < F.lit(before)) & F.col("parts_cost").isNotNull() & F.col("labor_cost").isNotNull() & F.col("work_order_id").isNotNull())
    per_order = costed.groupBy("work_order_id", month).agg(F.sum(F.col("parts_cost") + F.col("labor_cost")).alias("cost"))
    known = equipment.where("equipment_type is not null").select("equipment_id", "equipment_type")
    sums = (
        per_order.join(orders.select("work_order_id", "equipment_id"), "work_order_id")
        .join(known, "equipment_id")
        .groupBy("equipment_type", "month")
        .agg(F.sum("cost").alias("cost"))
    )
    # One row per type and month from here on.
    start = F.min(F.min("month")).over(Window.partitionBy())
    last = F.add_months(F.lit(before), -1)
    every = sums.groupBy("equipment_type").agg(start.alias("start")).select("equipment_type", F.explode(F.sequence("start", last, F.expr("interval 1 month"))).alias("month"))
    return every.join(sums, ["equipment_type", "month"], "left").fillna(0.0, ["cost"])


def _level(how: str, past: Column) -> Column:
    """Mean or median of an array of costs; NULL if it is empty."""
    n = F.size(past)
    if how == "mean":
        return F.when(n > 0, F.aggregate(past, F.lit(0.0), lambda a, b: a + b) / n)
    ordered = F.array_sort(past)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def maintenance_cost_forecast(costs: DataFrame, first: _dt.date, ahead: int = 3, tried: int = 12) -> DataFrame:
    """Predicted cost of each equipment type in the ``ahead`` months from ``first`` on: (equipment_type, month, predicted_cost).

    ``costs`` is what :func:`monthly_costs` gives for the time before ``first``.
    Both methods are tried on forecasts that start in the last ``tried`` months.
    """
    along = Window.partitionBy("equipment_type").orderBy("month")
    today = costs.select("equipment_type", F.lit(first).alias("month"), F.lit(None).cast("double").alias("cost")).distinct()
    views = [_level(how, F.collect_list("cost").over(along.rowsBetween(-n, -1))) for how, n in VIEWS]
    methods = {"combined": sum(views[1:], views[0]) / len(views), "year": views[VIEWS.index(("mean", 12))]}
    actual = F.collect_list("cost").over(along.rowsBetween(0, ahead - 1))
    levels = costs.unionByName(today).select("equipment_type", "month", actual.alias("actual"), *(level.alias(name) for name, level in methods.items()))

    def error(level: str) -> Column:
        return F.aggregate("actual", F.lit(0.0), lambda total, cost: total + F.abs(cost - F.col(level)))

    past = levels.where((F.col("month") >= F.add_months(F.lit(first), -tried)) & (F.size("actual") == ahead))
    combined, year = past.agg(*(F.coalesce(F.sum(error(name)), F.lit(0.0)) for name in methods)).first()
    months = [F.lit(f"{first.year + (first.month - 1 + i) // 12}-{(first.month - 1 + i) % 12 + 1:02d}") for i in range(ahead)]
    predicted = F.greatest(F.lit(0.0), F.col("combined" if combined < year else "year")).alias("predicted_cost")
    return levels.where(F.col("month") == F.lit(first)).select("equipment_type", F.explode(F.array(*months)).alias("month"), predicted)
