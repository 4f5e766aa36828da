"""Planning maintenance work: technicians' queues and load, due services, scores per order, and what makers cost.

All functions take current states: one row per code, as
:mod:`atelier.operators.state` makes them.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from itertools import combinations as combinations_of
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier import config
from atelier.functions import pct
from atelier.operators.enrich import work_order_columns
from atelier.operators.ranking import running_totals_by_key
from atelier.session import materialize


def is_open() -> Column:
    """Neither completed nor cancelled; an order without a status is open."""
    return F.col("completion_date").isNull() & ~F.coalesce(F.col("status") == config.STATUS_CANCELLED, F.lit(False))


def _has_type(name: str) -> Column:
    return F.coalesce(F.col("work_order_type") == name, F.lit(False))


def _completed() -> Column:
    return F.coalesce(F.col("status") == config.STATUS_COMPLETED, F.lit(False)) & F.col("completion_date").isNotNull()


def open_order_schedule(orders: DataFrame, as_of: _dt.date, capacity: int = config.WEEKLY_CAPACITY_HOURS) -> DataFrame:
    """Each open order's place in its technician's queue and the week in which it can start.

    Technicians work through their orders by urgency, then deadline, then code,
    ``capacity`` hours a week from the first Monday after ``as_of``. Hours are
    estimates in hundredths; a missing or negative one counts as 0. Orders
    without a technician are listed without a place.
    """
    hours = F.when(F.col("estimated_hours") > 0, F.round("estimated_hours", 2).try_cast("decimal(20,2)"))
    rows = orders.where(is_open()).select(
        "work_order_id", "assigned_technician", "planned_date", work_order_columns()["priority_score"].alias("score"), F.coalesce(hours, F.lit(0).cast("decimal(20,2)")).alias("hours")
    )
    order = [F.desc("score"), F.asc_nulls_last("planned_date"), F.asc("work_order_id")]
    queued = running_totals_by_key(rows.where("assigned_technician is not null"), "assigned_technician", order, "hours", "queue_position", "hours_before")
    monday = as_of + _dt.timedelta(days=7 - as_of.weekday())
    weeks = F.floor(F.col("hours_before") / capacity).cast("int")
    placed = queued.select(
        "work_order_id",
        "assigned_technician",
        F.col("queue_position").cast("long").alias("queue_position"),
        F.col("hours_before").cast("double").alias("hours_before"),
        F.date_add(F.lit(monday), 7 * weeks).alias("start_week"),
    )
    return placed.unionByName(rows.where("assigned_technician is null").select("work_order_id", "assigned_technician"), allowMissingColumns=True)


def preventive_effect_on_failures(orders: DataFrame, equipment: DataFrame, first: _dt.date, last: _dt.date, days: int = 30) -> DataFrame:
    """Corrective orders in the ``days`` before and after preventive services, per equipment type.

    Counts services completed from ``first`` to ``last``, which should leave room
    for both windows in the recorded period. A failure counts for every service
    whose window holds it; those created on the day of the service do not count.
    Orders are first counted per equipment and day, so no pairs of orders are
    built and one equipment has at most a row a day.
    """
    service = _has_type(config.TYPE_PREVENTIVE) & _completed() & F.col("completion_date").between(F.lit(first), F.lit(last))
    failure = _has_type(config.TYPE_CORRECTIVE) & F.col("creation_date").isNotNull()
    events = orders.where("equipment_id is not null").select(
        "equipment_id", service.cast("int").alias("service"), failure.cast("int").alias("failure"), F.when(service, F.col("completion_date")).when(failure, F.col("creation_date")).alias("day")
    )
    daily = events.where("day is not null").groupBy("equipment_id", F.unix_date("day").alias("day")).agg(F.sum("service").alias("services"), F.sum("failure").alias("failures"))
    by_day = Window.partitionBy("equipment_id").orderBy("day")

    def within(start: int, end: int) -> Column:
        return F.col("services") * F.coalesce(F.sum("failures").over(by_day.rangeBetween(start, end)), F.lit(0))

    counted = daily.select("equipment_id", "services", within(-days, -1).alias("before"), within(1, days).alias("after"))
    per_equipment = counted.where("services > 0").groupBy("equipment_id").agg(*(F.sum(c).alias(c) for c in ("services", "before", "after")))
    return (
        per_equipment.join(equipment.select("equipment_id", "equipment_type"), "equipment_id")
        .groupBy("equipment_type")
        .agg(F.sum("services").alias("services"), F.sum("before").alias("failures_before"), F.sum("after").alias("failures_after"))
        .withColumn("change_pct", F.try_divide(100.0 * (F.col("failures_after") - F.col("failures_before")), F.col("failures_before")))
    )


def preventive_due_list(orders: DataFrame, as_of: _dt.date) -> DataFrame:
    """When each equipment's next preventive service is due, by the median gap between its services.

    Services completed on one day are one. Equipment with fewer than two service
    dates has no interval and is not listed. ``days_overdue`` is negative before
    the due date.
    """
    days = (
        orders.where(_has_type(config.TYPE_PREVENTIVE) & F.col("equipment_id").isNotNull())
        .groupBy("equipment_id", F.when(_completed(), F.col("completion_date")).alias("served"))
        .agg(F.bool_or(is_open()).alias("open"))
    )
    previous = F.lag("served").over(Window.partitionBy("equipment_id").orderBy(F.asc_nulls_first("served")))
    due = F.date_add("last_service", F.ceil("interval_days").cast("int"))
    return (
        days.withColumn("gap", F.datediff("served", previous))
        .groupBy("equipment_id")
        .agg(F.max("served").alias("last_service"), F.median("gap").alias("interval_days"), F.bool_or("open").alias("has_open_order"))
        .where("interval_days is not null")
        .select("equipment_id", "last_service", "interval_days", due.alias("next_due"), F.datediff(F.lit(as_of), due).alias("days_overdue"), "has_open_order")
    )


SCORECARD_DIMENSIONS = ("priority", "assigned_technician", "work_order_type", "equipment_id")


def work_order_scorecard(orders: DataFrame, equipment: DataFrame) -> DataFrame:
    """Completion, punctuality and preventive share of orders on known equipment, overall and by four dimensions.

    Each order counts once. All dimensions come from one pass over the orders.
    """
    dims = [F.col(c) for c in SCORECARD_DIMENSIONS]
    late = work_order_columns()["is_delayed"]
    flags = {
        "completed_orders": _completed(),
        "on_time_orders": _completed() & ~late,
        "preventive_orders": _has_type(config.TYPE_PREVENTIVE),
        "corrective_orders": _has_type(config.TYPE_CORRECTIVE),
    }
    known = orders.join(equipment.select("equipment_id"), "equipment_id", "left_semi").select(*dims, *(f.cast("int").alias(n) for n, f in flags.items()))
    single = [F.grouping(c) == 0 for c in SCORECARD_DIMENSIONS]
    dimension, label = F.lit("all"), F.lit(None).cast("string")
    for name, here in zip(SCORECARD_DIMENSIONS, single):
        dimension, label = F.when(here, name).otherwise(dimension), F.when(here, F.col(name)).otherwise(label)
    return (
        known.groupingSets([[], *([c] for c in dims)], *dims)
        .agg(dimension.alias("dimension"), label.alias("label"), F.count(F.lit(1)).alias("orders"), *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in flags))
        .where("orders > 0")
        .select(
            "dimension",
            "label",
            "orders",
            "completed_orders",
            "on_time_orders",
            pct("on_time_orders", "completed_orders").alias("on_time_pct"),
            "preventive_orders",
            "corrective_orders",
            pct("preventive_orders", F.col("preventive_orders") + F.col("corrective_orders")).alias("preventive_pct"),
        )
    )


def technician_utilisation(interventions: DataFrame, orders: DataFrame, capacity: int = config.WEEKLY_CAPACITY_HOURS) -> DataFrame:
    """Hours booked per technician and week against ``capacity``; above 100% is overload.

    An intervention counts with all its hours in the week in which it starts, for
    the technician of its order. Hours are summed per order and week first, so a
    standing order with much of the work does not load one task.
    """
    week = F.to_date(F.date_trunc("week", "started_at")).alias("week_start")
    per_order = (
        interventions.where("started_at is not null and duration_hours > 0 and work_order_id is not null")
        .groupBy("work_order_id", week)
        .agg(F.count(F.lit(1)).alias("interventions"), F.sum("duration_hours").alias("booked_hours"))
    )
    technicians = orders.where("assigned_technician is not null").select("work_order_id", "assigned_technician")
    return (
        per_order.join(technicians, "work_order_id")
        .groupBy("assigned_technician", "week_start")
        .agg(F.sum("interventions").alias("interventions"), F.sum("booked_hours").alias("booked_hours"))
        .withColumn("utilisation_pct", 100 * F.col("booked_hours") / capacity)
    )


def parts_cost_by_manufacturer(interventions: DataFrame, orders: DataFrame, equipment: DataFrame) -> DataFrame:
    """Parts and labour cost per manufacturer and per model, by intervention and by equipment worked on.

    Costs are summed per order and then per equipment, which has one maker and
    model, so equipment is counted without a distinct count.
    """
    sums = [F.sum(c).alias(c) for c in ("interventions", "parts_cost", "labor_cost")]
    costed = interventions.where("parts_cost is not null and labor_cost is not null and work_order_id is not null")
    per_order = costed.groupBy("work_order_id").agg(F.count(F.lit(1)).alias("interventions"), *sums[1:])
    per_equipment = per_order.join(orders.select("work_order_id", "equipment_id"), "work_order_id").groupBy("equipment_id").agg(*sums)
    made = per_equipment.join(equipment.select("equipment_id", "manufacturer", "model"), "equipment_id")
    maker, model = F.col("manufacturer"), F.col("model")
    costs = made.groupingSets([[maker], [maker, model]], maker, model).agg(
        F.when(F.grouping("model") == 1, "manufacturer").otherwise("model").alias("level"), F.count(F.lit(1)).alias("equipment_count"), *sums
    )
    each = [(F.col(f"{kind}_cost") / F.col(count)).alias(f"{kind}_per_{name}") for name, count in (("intervention", "interventions"), ("equipment", "equipment_count")) for kind in ("parts", "labor")]
    return costs.select("level", "manufacturer", "model", "interventions", "equipment_count", "parts_cost", "labor_cost", *each)


def technician_double_bookings(interventions: DataFrame, orders: DataFrame) -> DataFrame:
    """Hours booked, hours busy and hours booked more than once, per technician and calendar day.

    An intervention occupies the technician of its order from its start for its
    duration, also past midnight. Starts and ends are counted per instant first,
    so a day costs as many rows as it has different instants, however many
    interventions share them. Times are exact to the microsecond.
    """
    day_length = 24 * 3600 * 10**6
    seconds = (F.hour("started_at") * 60 + F.minute("started_at")) * 60 + F.expr("extract(SECOND FROM started_at)")
    begin, length = (seconds * 10**6).cast("long"), F.greatest(F.round(F.col("duration_hours") * 3.6e9).cast("long"), F.lit(1))
    timed = interventions.where(F.col("started_at").isNotNull() & (F.col("duration_hours") > 0) & (F.col("duration_hours") < float("inf")))
    spans = (
        timed.select("work_order_id", F.to_date("started_at").alias("first_day"), begin.alias("begin"), (begin + length).alias("end"))
        .join(orders.where("assigned_technician is not null").select("work_order_id", "assigned_technician"), "work_order_id")
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.floor((F.col("end") - 1) / day_length).cast("int"))))
    )
    midnight = F.col("later").cast("long") * day_length
    start, stop = F.greatest(F.col("begin") - midnight, F.lit(0)), F.least(F.col("end") - midnight, F.lit(day_length))
    changes = (
        spans.select(
            "assigned_technician",
            F.date_add("first_day", F.col("later")).alias("day"),
            F.inline(F.array(F.struct(start.alias("at"), F.lit(1).alias("step")), F.struct(stop.alias("at"), F.lit(-1).alias("step")))),
        )
        .groupBy("assigned_technician", "day", "at")
        .agg(F.sum("step").alias("step"))
    )
    in_order = Window.partitionBy("assigned_technician", "day").orderBy("at")
    stretches = changes.select("assigned_technician", "day", F.sum("step").over(in_order).alias("running"), (F.lead("at").over(in_order) - F.col("at")).alias("length"))

    def hours(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)) / 3.6e9

    return stretches.groupBy("assigned_technician", "day").agg(
        hours(F.col("running") * F.col("length")).alias("booked_hours"),
        hours(F.when(F.col("running") >= 1, F.col("length"))).alias("busy_hours"),
        hours(F.when(F.col("running") >= 2, F.col("length"))).alias("double_booked_hours"),
    )


#: What is known of an order before it is done: three attributes of its own, three of its equipment.
DRIVERS = ["priority", "work_order_type", "assigned_technician", "equipment_type", "location", "criticality"]


def late_order_drivers(orders: DataFrame, equipment: DataFrame, least_pct: int = 1, most_set: int = 3) -> DataFrame:
    """Combinations of up to ``most_set`` attributes and how often completed orders that fit them were late.

    Combinations that fit fewer than ``least_pct`` percent of the orders are left
    out. A value that is rarer by itself can't be part of any other, so such values are
    blanked before orders are counted per combination; at most
    ``100 / least_pct`` values an attribute remain, which the plan holds.
    """
    late = F.count_if(work_order_columns()["is_delayed"])
    known = orders.where(_completed()).join(equipment.select("equipment_id", *DRIVERS[3:]), "equipment_id")
    counts = materialize(known.groupBy(*DRIVERS).agg(F.count("*").alias("orders"), late.alias("late_orders")), "late-orders")
    total = counts.agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("late_orders"), F.lit(0)).alias("late")).first()
    enough = F.col("orders") * 100 >= total["orders"] * least_pct
    values = counts.select("orders", F.inline(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in DRIVERS])))
    common = values.where("value is not null").groupBy("name", "value").agg(F.sum("orders").alias("orders")).where(enough).collect()
    kept = {name: F.when(F.col(name).isin([r["value"] for r in common if r["name"] == name]), F.col(name)).alias(name) for name in DRIVERS}
    sums = F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders")
    blanked = counts.select(*kept.values(), "orders", "late_orders").groupBy(*DRIVERS).agg(*sums)
    combinations = [
        F.when(
            reduce(and_, [F.col(name).isNotNull() for name in chosen]),
            F.struct(*[(F.col(name) if name in chosen else F.lit(None).cast("string")).alias(name) for name in DRIVERS]),
        )
        for size in range(1, most_set + 1)
        for chosen in combinations_of(DRIVERS, size)
    ]
    found = blanked.select("orders", "late_orders", F.explode(F.array_compact(F.array(*combinations))).alias("fits")).groupBy("fits").agg(*sums).where(enough)
    late_pct = 100 * F.col("late_orders") / F.col("orders")
    overall = F.lit(100 * total["late"] / total["orders"] if total["late"] else None).cast("double")
    return found.select("fits.*", "orders", "late_orders", late_pct.alias("late_pct"), (late_pct / overall).alias("lift"))
