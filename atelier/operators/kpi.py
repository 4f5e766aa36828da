"""Maintenance KPIs over the unified table.

Every function takes the unified table (one row per intervention of a kept
order, plus one row per kept order without any) and returns a small
aggregate. Counts of "orders" are row counts unless a name says otherwise, so
an order with three interventions counts three times.

"Completed" has three meanings on purpose: status ``Terminé`` with a
completion date (on-time rate), status ``Terminé`` alone (technician and
executive figures), and a completion date alone (delay statistics on orders).
Measures other than counts are rounded half up to two decimals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier import config
from atelier.functions import band, month_text, pct, round2
from atelier.operators.ranking import global_running_total

# ---------------------------------------------------------------- predicates


def status_completed() -> Column:
    return F.col("status") == F.lit(config.STATUS_COMPLETED)


def completed_with_date() -> Column:
    """Status exactly 'Terminé' and a completion date: the on-time population."""
    return status_completed() & F.col("completion_date").isNotNull()


def has_intervention() -> Column:
    return F.col("intervention_id").isNotNull()


def repair_rows() -> Column:
    """Rows that count for mean time to repair: an intervention with a duration."""
    return has_intervention() & F.col("duration_hours").isNotNull()


def costed_rows() -> Column:
    """Rows that count for costs: an intervention with a total cost."""
    return has_intervention() & F.col("total_cost").isNotNull()


def on_time() -> Column:
    return ~F.col("is_delayed")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _counter(grain: str) -> Callable[[Column], Column]:
    """How a KPI counts where a condition holds: ``rows``, or each ``work_order`` once.

    Columns keep their names in both grains. An order is on time if none of its
    rows is late, so on-time counts are taken as all minus late. Rows without an
    order code belong to no order.
    """
    if grain == "rows":
        return _count_if
    if grain == "work_order":
        return lambda cond: F.count_distinct(F.when(cond, F.col("work_order_id")))
    raise ValueError(f"grain must be 'rows' or 'work_order', not {grain!r}")


def _desc_then_key(measure: str, *keys: str) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


# ------------------------------------------------------------ on-time rate


def on_time_rate(unified: DataFrame, grain: str = "rows") -> DataFrame:
    """Completed rows, rows not delayed, their percentage and the mean signed delay.

    A NULL delay (no planned date) counts as on time. With no completed rows
    the result is 0, NULL, NULL, NULL. ``grain="work_order"`` counts each
    completed order once instead (see :func:`on_time_rate_by_work_order`).
    """
    if grain == "work_order":
        return on_time_rate_by_work_order(unified)
    if grain != "rows":
        raise ValueError(f"grain must be 'rows' or 'work_order', not {grain!r}")
    kept = unified.where(completed_with_date())
    return kept.agg(
        F.count(F.lit(1)).alias("completed_rows"),
        F.sum(on_time().cast("long")).alias("on_time_rows"),
        F.avg("delay_days").alias("_mean_delay"),
    ).select(
        "completed_rows",
        "on_time_rows",
        pct("on_time_rows", "completed_rows").alias("on_time_pct"),
        round2("_mean_delay").alias("mean_delay_days"),
    )


def on_time_by_priority(unified: DataFrame, grain: str = "rows") -> DataFrame:
    """On-time percentage of completed rows (or orders, by ``grain``) per priority, best first."""
    count = _counter(grain)
    return (
        unified.where(completed_with_date())
        .groupBy("priority")
        .agg(count(F.lit(True)).alias("completed_rows"), (count(F.lit(True)) - count(~on_time())).alias("_on_time"))
        .select("priority", "completed_rows", pct("_on_time", "completed_rows").alias("on_time_pct"))
        .orderBy(*_desc_then_key("on_time_pct", "priority"))
    )


def on_time_rate_by_work_order(unified: DataFrame) -> DataFrame:
    """On-time rate counted once per completed order instead of once per row.

    An order's delay is the largest non-NULL delay of its rows; it is late when
    that delay is above zero. Repeated rows of an order change nothing.
    """
    orders = (
        unified.where(completed_with_date() & F.col("work_order_id").isNotNull())
        .groupBy("work_order_id")
        .agg(F.max("delay_days").alias("delay"))
    )
    late = F.coalesce(F.col("delay") > 0, F.lit(False))
    return orders.agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.sum((~late).cast("long")).alias("on_time_orders"),
        F.avg("delay").alias("_mean_delay"),
    ).select(
        "completed_orders",
        "on_time_orders",
        pct("on_time_orders", "completed_orders").alias("on_time_pct"),
        round2("_mean_delay").alias("mean_delay_days"),
    )


# --------------------------------------------------------- time to repair


def mttr(unified: DataFrame) -> DataFrame:
    """Mean intervention duration in hours and days, over every intervention with a duration.

    This is the mean length of all interventions (preventive ones and those on
    open orders included), not a per-failure figure.
    """
    return (
        unified.where(repair_rows())
        .agg(F.avg("duration_hours").alias("_mean"), F.count(F.lit(1)).alias("intervention_count"))
        .select(
            round2("_mean").alias("mttr_hours"),
            round2(F.col("_mean") / 24).alias("mttr_days"),
            "intervention_count",
        )
    )


def mttr_by(unified: DataFrame, key: str) -> DataFrame:
    """Mean time to repair per ``key``, slowest first."""
    return (
        unified.where(repair_rows())
        .groupBy(key)
        .agg(
            round2(F.avg("duration_hours")).alias("mttr_hours"),
            F.count(F.lit(1)).alias("intervention_count"),
        )
        .orderBy(*_desc_then_key("mttr_hours", key))
    )


def mttr_by_equipment_type(unified: DataFrame) -> DataFrame:
    return mttr_by(unified, "equipment_type")


def mttr_by_intervention_type(unified: DataFrame) -> DataFrame:
    return mttr_by(unified, "intervention_type")


# -------------------------------------------------------------------- cost


def maintenance_cost(unified: DataFrame) -> DataFrame:
    """Total and mean cost, intervention count, and total per distinct equipment among costed rows."""
    return (
        unified.where(costed_rows())
        .agg(
            F.sum("total_cost").alias("_total"),
            F.avg("total_cost").alias("_mean"),
            F.count(F.lit(1)).alias("intervention_count"),
            F.count_distinct("equipment_id").alias("_equipment"),
        )
        .select(
            round2("_total").alias("total_cost"),
            round2("_mean").alias("mean_cost"),
            "intervention_count",
            round2(F.try_divide(F.col("_total"), F.col("_equipment"))).alias("cost_per_equipment"),
        )
    )


def cost_by(unified: DataFrame, key: str) -> DataFrame:
    """Total cost, mean cost and count per ``key``, largest total first."""
    return (
        unified.where(costed_rows())
        .groupBy(key)
        .agg(
            F.sum("total_cost").alias("_total"),
            round2(F.avg("total_cost")).alias("mean_cost"),
            F.count(F.lit(1)).alias("intervention_count"),
        )
        .select(key, round2("_total").alias("total_cost"), "mean_cost", "intervention_count")
        .orderBy(*_desc_then_key("total_cost", key))
    )


def cost_by_equipment_type(unified: DataFrame) -> DataFrame:
    return cost_by(unified, "equipment_type")


def cost_by_criticality(unified: DataFrame) -> DataFrame:
    return cost_by(unified, "criticality")


def cost_by_age_category(unified: DataFrame) -> DataFrame:
    """Cost per equipment age band (from the unified age), bands from new to old."""
    labels = [label for _, label in config.AGE_BANDS] + [config.AGE_BAND_LAST]
    order = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("age_category"))
    return (
        unified.where(costed_rows())
        .withColumn("age_category", band("age_years", config.AGE_BANDS, config.AGE_BAND_LAST))
        .groupBy("age_category")
        .agg(
            round2(F.sum("total_cost")).alias("total_cost"),
            round2(F.avg("total_cost")).alias("mean_cost"),
            F.count(F.lit(1)).alias("intervention_count"),
        )
        .orderBy(order)
    )


def criticality_cost_pivot(unified: DataFrame) -> DataFrame:
    """Cost per location with one column per criticality label and one for the rest.

    A conditional aggregate per column: one pass, no separate pivot-value job.
    """
    crit = F.col("criticality")
    cells = {
        f"cost_{label.lower()}": F.when(crit == F.lit(label), F.col("total_cost"))
        for label in config.CRITICALITY_LABELS
    }
    known = F.coalesce(crit.isin(*config.CRITICALITY_LABELS), F.lit(False))
    cells["cost_other"] = F.when(~known, F.col("total_cost"))
    return (
        unified.where(costed_rows())
        .groupBy("location")
        .agg(*[round2(F.sum(expr)).alias(name) for name, expr in cells.items()])
        .orderBy(F.col("location").asc_nulls_first())
    )


def cost_rollup_location_type(unified: DataFrame) -> DataFrame:
    """Cost per (location, equipment type), per location, and overall, told apart by ``level``.

    The overall row is there even if nothing was costed.
    """
    cells = (
        unified.where(costed_rows())
        .groupBy("location", "equipment_type")
        .agg(F.sum("total_cost").alias("_total"), F.count(F.lit(1)).alias("_n"))
    )
    sums = (F.sum("_total").alias("_total"), F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"))
    levels = {"location_type": cells, "location": cells.groupBy("location").agg(*sums), "all": cells.agg(*sums)}
    none = F.lit(None).cast("string")
    rows = [
        df.select(
            F.lit(level).alias("level"),
            *[(F.col(c) if c in df.columns else none).alias(c) for c in ("location", "equipment_type")],
            round2("_total").alias("total_cost"),
            F.col("_n").alias("intervention_count"),
        )
        for level, df in levels.items()
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def cost_pareto_equipment(unified: DataFrame) -> DataFrame:
    """Equipment ranked by total cost with cumulative share; marks the first 80% of cost.

    ``in_top_80`` holds when the unrounded share before the row is below 80.
    The ranking is a distributed running total, not a one-task window.
    """
    per_equipment = (
        unified.where(costed_rows() & F.col("equipment_id").isNotNull())
        .groupBy("equipment_id")
        .agg(F.sum("total_cost").alias("total_cost"))
    )
    ranked = global_running_total(
        per_equipment,
        [F.col("total_cost").desc(), F.col("equipment_id").asc()],
        "total_cost",
        rank_col="cost_rank",
        total_col="_running",
        grand_col="_grand",
    )
    share = F.try_divide("_running", "_grand")
    share_before = F.try_divide(F.col("_running") - F.col("total_cost"), F.col("_grand"))
    return (
        ranked.select(
            "equipment_id",
            "total_cost",
            "cost_rank",
            F.when(F.col("_grand") != 0, F.round(share * 100, 2)).alias("cumulative_pct"),
            F.coalesce(share_before * 100 < 80, F.lit(False)).alias("in_top_80"),
        )
        .orderBy("cost_rank")
    )


def top_interventions_per_equipment_type(unified: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` costliest intervention rows within each equipment type.

    The ``row_number() <= k`` filter lets Spark keep only k rows per type in
    each map task before the shuffle, so a dominant type does not load one task.
    """
    w = Window.partitionBy("equipment_type").orderBy(
        F.col("total_cost").desc(),
        F.col("intervention_id").asc_nulls_last(),
        F.col("work_order_id").asc_nulls_last(),
    )
    return (
        unified.where(costed_rows())
        .select("equipment_type", "intervention_id", "work_order_id", "total_cost")
        .withColumn("cost_rank", F.row_number().over(w))
        .where(F.col("cost_rank") <= k)
        .select("equipment_type", "cost_rank", "intervention_id", "work_order_id", "total_cost")
    )


# ------------------------------------------------------------ technicians


def technician_performance(unified: DataFrame, grain: str = "rows") -> DataFrame:
    """Per technician on 'Terminé' rows: distinct orders, on-time rate, mean hours, total cost.

    The on-time share is rounded to five decimals before it becomes a
    percentage rounded to two, so 5 of 11 gives 45.46. ``grain`` says whether it
    is a share of rows or of orders.
    """
    count = _counter(grain)
    share = F.round(
        F.col("_on_time").cast("decimal(20,0)") / F.col("_rows").cast("decimal(20,0)"), 5
    )
    return (
        unified.where(status_completed() & F.col("assigned_technician").isNotNull())
        .groupBy("assigned_technician")
        .agg(
            F.count_distinct("work_order_id").alias("orders_handled"),
            (count(F.lit(True)) - count(~on_time())).alias("_on_time"),
            count(F.lit(True)).alias("_rows"),
            round2(F.avg("duration_hours")).alias("mean_duration_hours"),
            round2(F.sum("total_cost")).alias("total_cost"),
        )
        .select(
            "assigned_technician",
            "orders_handled",
            F.round(share * 100, 2).cast("double").alias("on_time_pct"),
            "mean_duration_hours",
            "total_cost",
        )
        .orderBy(F.col("orders_handled").desc(), F.col("assigned_technician").asc())
    )


def technician_efficiency(unified: DataFrame) -> DataFrame:
    """Per technician: mean of cost per hour over their interventions (a mean of ratios), cheapest first."""
    return (
        unified.where(
            costed_rows()
            & F.col("assigned_technician").isNotNull()
            & (F.col("duration_hours") > 0)
        )
        .groupBy("assigned_technician")
        .agg(
            round2(F.avg(F.col("total_cost") / F.col("duration_hours"))).alias("cost_per_hour"),
            F.count(F.lit(1)).alias("intervention_count"),
        )
        .orderBy(F.col("cost_per_hour").asc(), F.col("assigned_technician").asc())
    )


def technician_monthly_workload(unified: DataFrame) -> DataFrame:
    """Interventions, hours and distinct orders per technician and creation month, ranked by hours."""
    per_month = (
        unified.where(
            F.col("assigned_technician").isNotNull()
            & has_intervention()
            & F.col("creation_date").isNotNull()
        )
        .withColumn("month", month_text("creation_date"))
        .groupBy("assigned_technician", "month")
        .agg(
            F.count(F.lit(1)).alias("interventions"),
            F.coalesce(F.sum("duration_hours"), F.lit(0.0)).alias("total_hours"),
            F.count_distinct("work_order_id").alias("work_orders"),
        )
    )
    w = Window.partitionBy("month").orderBy(F.col("total_hours").desc())
    return per_month.withColumn("hours_rank", F.rank().over(w)).orderBy(
        "month", "hours_rank", "assigned_technician"
    )


# ------------------------------------------------- preventive / corrective


def _preventive_or_corrective() -> Column:
    return F.col("work_order_type").isin(config.TYPE_PREVENTIVE, config.TYPE_CORRECTIVE)


def maintenance_mix(unified: DataFrame, grain: str = "rows") -> DataFrame:
    """Preventive versus corrective rows with an intervention: counts, shares, mean cost and hours.

    The share's denominator is a window over the (at most two) group rows.
    ``grain`` says whether counts and shares are of rows or of orders; the means
    are always over interventions.
    """
    groups = (
        unified.where(_preventive_or_corrective() & has_intervention())
        .groupBy("work_order_type")
        .agg(
            _counter(grain)(F.lit(True)).alias("row_count"),
            round2(F.avg("total_cost")).alias("mean_cost"),
            round2(F.avg("duration_hours")).alias("mean_duration_hours"),
        )
    )
    both = F.sum("row_count").over(Window.partitionBy())
    return groups.select(
        "work_order_type",
        "row_count",
        pct("row_count", both).alias("share_pct"),
        "mean_cost",
        "mean_duration_hours",
    ).orderBy(F.col("row_count").desc(), F.col("work_order_type").asc())


def preventive_ratio(unified: DataFrame, grain: str = "rows") -> DataFrame:
    """Preventive rows, corrective rows and their ratio per equipment with corrective work.

    Orders without an intervention count here (one row each). ``grain`` says
    whether rows or orders are counted.
    """
    count = _counter(grain)
    ratio = F.round(
        F.col("preventive_rows").cast("decimal(20,0)") / F.col("corrective_rows").cast("decimal(20,0)"),
        2,
    ).cast("double")
    return _by_ratio(
        unified.where(_preventive_or_corrective())
        .groupBy("equipment_id", "equipment_name")
        .agg(
            count(F.col("work_order_type") == F.lit(config.TYPE_PREVENTIVE)).alias("preventive_rows"),
            count(F.col("work_order_type") == F.lit(config.TYPE_CORRECTIVE)).alias("corrective_rows"),
        )
        .where(F.col("corrective_rows") > 0)
        .withColumn("ratio", ratio)
    )


def _by_ratio(ratios: DataFrame) -> DataFrame:
    return ratios.orderBy(
        F.col("ratio").desc(),
        F.col("equipment_id").asc_nulls_first(),
        F.col("equipment_name").asc_nulls_first(),
    )


def highest_ratios(ratios: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of a stored :func:`preventive_ratio` (a top-k, planned without a full sort)."""
    return _by_ratio(ratios).limit(k)


def top_preventive_ratio(unified: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of :func:`preventive_ratio` (a top-k, planned without a full sort)."""
    return preventive_ratio(unified).limit(k)


# -------------------------------------------------------------- summaries


def executive_summary(unified: DataFrame, grain: str = "rows") -> DataFrame:
    """One row over the whole unified table: counts, on-time rate, MTTR, costs, preventive share.

    The on-time rate here uses status 'Terminé' without requiring a completion
    date, and the preventive share counts orders without an intervention, so
    both can differ from the dedicated KPIs. ``grain`` says whether both are
    shares of rows or of orders.
    """
    count = _counter(grain)
    wtype = F.col("work_order_type")
    return unified.agg(
        F.count_distinct("equipment_id").alias("equipment_count"),
        F.count_distinct("work_order_id").alias("work_order_count"),
        F.count_distinct("intervention_id").alias("intervention_count"),
        (count(status_completed()) - count(status_completed() & ~on_time())).alias("_on_time"),
        count(status_completed()).alias("_completed"),
        F.avg("duration_hours").alias("_mttr"),
        F.sum("total_cost").alias("_total"),
        F.avg("total_cost").alias("_mean"),
        count(wtype == F.lit(config.TYPE_PREVENTIVE)).alias("_preventive"),
        count(_preventive_or_corrective()).alias("_pc"),
    ).select(
        "equipment_count",
        "work_order_count",
        "intervention_count",
        pct("_on_time", "_completed").alias("on_time_pct"),
        round2("_mttr").alias("mttr_hours"),
        round2("_total").alias("total_cost"),
        round2("_mean").alias("mean_cost"),
        pct("_preventive", "_pc").alias("preventive_pct"),
    )


def summary_shares(summary: DataFrame) -> DataFrame:
    """Four chart rows from the executive summary; each pair adds to exactly 100."""
    def rest(c: str) -> Column:
        return F.round(F.lit(100.0) - F.col(c), 2)

    rows = [
        ("on_time", "on_time", F.col("on_time_pct")),
        ("on_time", "late", rest("on_time_pct")),
        ("preventive_share", "preventive", F.col("preventive_pct")),
        ("preventive_share", "corrective", rest("preventive_pct")),
    ]
    packed = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.lit(lbl).alias("label"), v.cast("double").alias("percentage"))
            for m, lbl, v in rows
        ]
    )
    return summary.select(F.inline(packed))


def monthly_kpi_trend(unified: DataFrame) -> DataFrame:
    """On-time rate, MTTR and cost per order-creation month, oldest first."""
    completed = completed_with_date()
    repair = repair_rows()
    return (
        unified.withColumn("month", month_text("creation_date"))
        .groupBy("month")
        .agg(
            _count_if(completed).alias("completed_rows"),
            _count_if(completed & on_time()).alias("_on_time"),
            _count_if(repair).alias("intervention_count"),
            F.avg(F.when(repair, F.col("duration_hours"))).alias("_mttr"),
            F.sum(F.when(costed_rows(), F.col("total_cost"))).alias("_total"),
        )
        .select(
            "month",
            "completed_rows",
            pct("_on_time", "completed_rows").alias("on_time_pct"),
            "intervention_count",
            round2("_mttr").alias("mttr_hours"),
            round2("_total").alias("total_cost"),
        )
        .orderBy(F.col("month").asc_nulls_first())
    )


def approx_distinct(col: str, lg_k: int = 14):
    """Estimated distinct non-NULL values: a DataSketches HLL sketch of 2^lg_k slots.

    Small groups stay in the sketch's exact coupon-list mode; large ones cost
    a fixed few kilobytes per group, with about 0.8% relative error at lg_k 14.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)), F.lit(0)).cast("long")


def approx_distinct_by_equipment_type(unified: DataFrame) -> DataFrame:
    """Estimated distinct work orders and interventions per equipment type."""
    return unified.groupBy("equipment_type").agg(
        approx_distinct("work_order_id").alias("approx_work_orders"),
        approx_distinct("intervention_id").alias("approx_interventions"),
    )


def equipment_type_cost_trend(unified: DataFrame) -> DataFrame:
    """Intervention cost and count per equipment type and order-creation quarter, with the change on the previous quarter.

    The window runs per equipment type over its quarters only.
    """
    quarter = F.concat(F.year("creation_date").cast("string"), F.lit("-Q"), F.quarter("creation_date").cast("string"))
    per = (
        unified.where(costed_rows() & F.col("creation_date").isNotNull())
        .groupBy("equipment_type", quarter.alias("quarter"))
        .agg(
            F.sum("total_cost").alias("_total"),
            F.count(F.lit(1)).alias("intervention_count"),
            F.min(F.year("creation_date") * 4 + F.quarter("creation_date")).alias("_number"),
        )
    )
    quarters = Window.partitionBy("equipment_type").orderBy("_number")
    # A quarter without costed interventions has no row, and the one after it no change.
    prev = F.when(F.lag("_number").over(quarters) == F.col("_number") - 1, F.lag("_total").over(quarters))
    return per.select(
        "equipment_type",
        "quarter",
        round2("_total").alias("total_cost"),
        "intervention_count",
        round2(F.col("_total") - prev).alias("change_on_previous"),
    ).orderBy(F.col("equipment_type").asc_nulls_first(), "quarter")
