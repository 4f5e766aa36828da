"""Profiling of the base tables: frequencies, shapes, statistics, previews.

Values are grouped as exact text, so case, accents, spaces and Unicode form
make separate groups, and NULL forms a group of its own. Counts are row
counts: repeated rows and re-sent codes count each time. Statistics are not
rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import days_between, month_text
from atelier.operators.enrich import enrich_interventions


def frequency(df: DataFrame, *keys: str) -> DataFrame:
    """Row count per distinct value of ``keys``, largest first, then keys ascending with NULL first."""
    return (
        df.groupBy(*keys)
        .count()
        .orderBy(F.col("count").desc(), *[F.col(k).asc_nulls_first() for k in keys])
    )


def criticality_by_status(equipments: DataFrame) -> DataFrame:
    """Two-way counts in long form; pairs with no rows are absent."""
    return (
        equipments.groupBy("criticality", "status")
        .count()
        .orderBy(
            F.col("criticality").asc_nulls_first(),
            F.col("count").desc(),
            F.col("status").asc_nulls_first(),
        )
    )


def location_summary(equipments: DataFrame) -> DataFrame:
    """Number of location groups (NULL is one) and the largest group; ties go to the smallest text.

    ``min_by`` over (-count, location NULL last) picks the top group in the same
    aggregation that counts the groups.
    """
    groups = equipments.groupBy("location").count()
    pick = F.struct(
        (-F.col("count")).alias("neg"),
        F.col("location").isNull().alias("is_null"),
        F.col("location").alias("loc"),
    )
    return groups.agg(
        F.count(F.lit(1)).alias("location_count"),
        F.min_by("location", pick).alias("top_location"),
        F.max("count").alias("top_count"),
    )


def work_order_calendar(work_orders: DataFrame) -> DataFrame:
    """Each row with the ``yyyy-MM`` month and the ISO week (no year) of its creation date."""
    return work_orders.select(
        "work_order_id",
        "creation_date",
        month_text("creation_date").alias("creation_month"),
        F.weekofyear("creation_date").alias("creation_week"),
    )


def monthly_work_orders(work_orders: DataFrame) -> DataFrame:
    """Rows created per month, oldest first; NULL dates form one NULL month."""
    return (
        work_orders.groupBy(month_text("creation_date").alias("creation_month"))
        .count()
        .orderBy(F.col("creation_month").asc_nulls_first())
    )


def busiest_month(work_orders: DataFrame) -> DataFrame:
    """The month with the most created rows; the earliest month wins a tie. No row without dates."""
    return (
        monthly_work_orders(work_orders.where(F.col("creation_date").isNotNull()))
        .orderBy(F.col("count").desc(), F.col("creation_month").asc())
        .limit(1)
    )


def duration_stats(interventions: DataFrame) -> DataFrame:
    """Mean, minimum, maximum and sample standard deviation of non-NULL durations."""
    h = F.col("duration_hours")
    return interventions.agg(
        F.avg(h).alias("mean_hours"),
        F.min(h).alias("min_hours"),
        F.max(h).alias("max_hours"),
        F.stddev_samp(h).alias("stddev_hours"),
    )


def cost_component_stats(interventions: DataFrame) -> DataFrame:
    """Sum and mean of parts and of labour; each skips only its own NULLs."""
    return interventions.agg(
        F.sum("parts_cost").alias("total_parts_cost"),
        F.sum("labor_cost").alias("total_labor_cost"),
        F.avg("parts_cost").alias("mean_parts_cost"),
        F.avg("labor_cost").alias("mean_labor_cost"),
    )


def costliest_interventions(interventions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest parts-plus-labour cost; NULL totals last.

    Sort-then-limit is planned as a top-k (``TakeOrderedAndProject``): each task
    keeps k rows, never a full sort.
    """
    return (
        interventions.select(
            "intervention_id",
            "intervention_type",
            "parts_cost",
            "labor_cost",
            (F.col("parts_cost") + F.col("labor_cost")).alias("total_cost"),
        )
        .orderBy(F.col("total_cost").desc_nulls_last(), F.col("intervention_id").asc_nulls_last())
        .limit(k)
    )


def mean_cost_by_intervention_type(interventions: DataFrame) -> DataFrame:
    """Mean total cost per type, dearest first; the count includes rows with a NULL cost."""
    return (
        interventions.groupBy("intervention_type")
        .agg(
            F.avg(F.col("parts_cost") + F.col("labor_cost")).alias("mean_cost"),
            F.count(F.lit(1)).alias("intervention_count"),
        )
        .orderBy(F.col("mean_cost").desc_nulls_last(), F.col("intervention_type").asc_nulls_first())
    )


def delay_stats(work_orders: DataFrame) -> DataFrame:
    """For rows with a completion date, whatever the status: mean signed delay, late count, total.

    With no such rows: NULL, NULL, 0 (a sum, not a count, keeps the late count NULL).
    """
    delay = days_between("completion_date", "planned_date")
    return (
        work_orders.where(F.col("completion_date").isNotNull())
        .select(delay.alias("delay"))
        .agg(
            F.avg("delay").alias("mean_delay_days"),
            F.sum(F.when(F.col("delay") > 0, 1).otherwise(0)).cast("long").alias("delayed_count"),
            F.count(F.lit(1)).alias("completed_count"),
        )
    )


def cost_per_hour_stats(interventions: DataFrame) -> DataFrame:
    """Mean, minimum and maximum of the rounded cost per hour (a mean of ratios)."""
    cph = enrich_interventions(interventions).select("cost_per_hour")
    return cph.agg(
        F.avg("cost_per_hour").alias("mean_cost_per_hour"),
        F.min("cost_per_hour").alias("min_cost_per_hour"),
        F.max("cost_per_hour").alias("max_cost_per_hour"),
    )


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column totals per named table, in one job (one aggregation per table, unioned)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return _union_all(parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table; an empty table gives 0."""
    return table_shape(tables).select("table_name", "row_count")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count per column of each table: one aggregation per table, then unpivoted."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns]
        )
        parts.append(
            counts.unpivot([], df.columns, "column_name", "null_count").select(
                F.lit(name).alias("table_name"), "column_name", "null_count"
            )
        )
    return _union_all(parts)


def preview_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    n: int = 5,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """A handful of rows to eyeball, optionally projected; give ``order_by`` for a stable pick."""
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return out.limit(n)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

