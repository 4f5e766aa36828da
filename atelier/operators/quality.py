"""Data-quality reports on the base tables.

Reports aggregate per key before they join or combine anything, so a hot
code (one order owning a third of the interventions) collapses to one row in
each map task before any shuffle. One-row statistics are combined by a union
and a column-wise max, never by a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions import pct


def _union_all(parts: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=allow_missing)
    return out


def _combine_one_row(parts: list[DataFrame]) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row (union, then max per column)."""
    cols = [c for p in parts for c in p.columns]
    return _union_all(parts, allow_missing=True).agg(*[F.max(c).alias(c) for c in cols])


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, NULL codes, distinct codes, codes on several rows, exact repeated rows.

    The code is the first column. Exact repeats compare all columns, load
    metadata included, with NULLs equal.
    """
    out = []
    for name, df in tables.items():
        key = df.columns[0]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        key_stats = per_key.agg(
            F.sum("n").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count_if(F.col(key).isNotNull()).alias("distinct_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
        )
        row_stats = df.groupBy(*df.columns).count().agg(F.count(F.lit(1)).alias("distinct_rows"))
        both = _combine_one_row([key_stats, row_stats])
        out.append(
            both.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                F.col("null_keys").cast("long").alias("null_keys"),
                F.col("distinct_keys").cast("long").alias("distinct_keys"),
                F.col("repeated_keys").cast("long").alias("repeated_keys"),
                (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows"))
                .cast("long")
                .alias("repeated_rows"),
            )
        )
    return _union_all(out)


def referential_integrity_report(
    equipments: DataFrame, work_orders: DataFrame, interventions: DataFrame
) -> DataFrame:
    """References the joins will drop, as four (check_name, row_count) rows.

    Rows on unknown codes are counted per referring code first, so the anti
    joins meet one row per code.
    """
    eq_ids = equipments.select("equipment_id").where(F.col("equipment_id").isNotNull()).distinct()
    wo_per_equipment = work_orders.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("n"))
    iv_per_order = interventions.groupBy("work_order_id").agg(F.count(F.lit(1)).alias("n"))
    wo_ids = work_orders.select("work_order_id").where(F.col("work_order_id").isNotNull()).distinct()

    def rows_on_unknown(name: str, per_code: DataFrame, key: str, known: DataFrame) -> DataFrame:
        return (
            per_code.join(known.withColumnRenamed(known.columns[0], key), key, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"))
            .select(F.lit(name).alias("check_name"), "row_count")
        )

    def codes_unused(name: str, codes: DataFrame, key: str, used: DataFrame) -> DataFrame:
        return (
            codes.join(used.select(F.col(used.columns[0]).alias(key)), key, "left_anti")
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .select(F.lit(name).alias("check_name"), "row_count")
        )

    return _union_all(
        [
            rows_on_unknown("work_orders_unknown_equipment", wo_per_equipment, "equipment_id", eq_ids),
            rows_on_unknown("interventions_unknown_work_order", iv_per_order, "work_order_id", wo_ids),
            codes_unused(
                "equipment_without_work_order",
                eq_ids,
                "equipment_id",
                wo_per_equipment.select("equipment_id").where(F.col("equipment_id").isNotNull()),
            ),
            codes_unused(
                "work_orders_without_intervention",
                wo_ids,
                "work_order_id",
                iv_per_order.select("work_order_id").where(F.col("work_order_id").isNotNull()),
            ),
        ]
    )


def validation_rules(entity: str) -> list[tuple[str, Column]]:
    """(rule name, violation predicate) for one base table. NULL comparisons never violate."""
    key = schemas.KEY_COLUMN[entity]
    rules = [
        ("null_key", F.col(key).isNull()),
        ("rescued_value", F.col(schemas.RESCUED).isNotNull()),
    ]
    if entity == schemas.EQUIPMENTS:
        rules.append(("future_installation", F.col("installation_date") > F.to_date(schemas.INGESTED_AT)))
    elif entity == schemas.WORK_ORDERS:
        rules += [
            ("completion_before_creation", F.col("completion_date") < F.col("creation_date")),
            ("planned_before_creation", F.col("planned_date") < F.col("creation_date")),
            ("negative_hours", (F.col("estimated_hours") < 0) | (F.col("actual_hours") < 0)),
        ]
    else:
        rules += [
            ("negative_duration", F.col("duration_hours") < 0),
            ("negative_cost", (F.col("parts_cost") < 0) | (F.col("labor_cost") < 0)),
            ("started_after_ingestion", F.col("started_at") > F.col(schemas.INGESTED_AT)),
        ]
    return rules


def _broken_rules(entity: str) -> Column:
    rules = validation_rules(entity)
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )


def quarantine_rows(df: DataFrame, entity: str) -> DataFrame:
    """One row per (input row, broken rule): table_name, record_id, source_file, rule."""
    key = schemas.KEY_COLUMN[entity]
    return df.select(
        F.lit(entity).alias("table_name"),
        F.col(key).alias("record_id"),
        F.col(schemas.SOURCE_FILE).alias("source_file"),
        F.explode(_broken_rules(entity)).alias("rule"),
    )


def clean_rows(df: DataFrame, entity: str) -> DataFrame:
    """The rows that break no rule."""
    return df.where(F.size(_broken_rules(entity)) == 0)


def quarantine_invalid_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([quarantine_rows(df, name) for name, df in tables.items()])


def rescued_data_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table, column) whose rescued-data JSON object names that column."""
    parts = []
    for name, df in tables.items():
        keys = F.array_distinct(F.json_object_keys(F.col(schemas.RESCUED)))
        parts.append(
            df.where(F.col(schemas.RESCUED).isNotNull())
            .select(F.explode(keys).alias("column_name"))
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "column_name", "row_count")
        )
    return _union_all(parts)


def data_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """First and last load time, distinct source files and rows loaded in the last 24 hours.

    Rows are first counted per load time, so the window that finds the last
    load runs over one row per load, not per data row.
    """
    parts = []
    for name, df in tables.items():
        ingested = F.col(schemas.INGESTED_AT)
        per_load = df.groupBy(ingested).agg(F.count(F.lit(1)).alias("n"))
        last = F.max(ingested).over(Window.partitionBy())
        loads = per_load.withColumn("_last", last).agg(
            F.min(ingested).alias("first_ingested_at"),
            F.max(ingested).alias("last_ingested_at"),
            F.sum(F.when(ingested > F.col("_last") - F.expr("INTERVAL 24 HOURS"), F.col("n"))).alias(
                "rows_last_day"
            ),
        )
        files = df.agg(F.count_distinct(schemas.SOURCE_FILE).alias("source_files"))
        parts.append(
            _combine_one_row([loads, files]).select(
                F.lit(name).alias("table_name"),
                "first_ingested_at",
                "last_ingested_at",
                F.coalesce(F.col("source_files"), F.lit(0)).cast("long").alias("source_files"),
                F.coalesce(F.col("rows_last_day"), F.lit(0)).cast("long").alias("rows_last_day"),
            )
        )
    return _union_all(parts)


LAG_BANDS = ((0, "negative"), (3, "0-2"), (8, "3-7"), (31, "8-30"))
LAG_BAND_LAST = "31+"


def late_arrival_report(interventions: DataFrame) -> DataFrame:
    """Rows per band of days between the start day and the load day, with their share."""
    lag = F.datediff(F.to_date(schemas.INGESTED_AT), F.to_date("started_at"))
    band_expr = F.when(F.col("started_at").isNull(), F.lit("unknown"))
    for upper, label in LAG_BANDS:
        band_expr = band_expr.when(lag < upper, F.lit(label))
    band_expr = band_expr.otherwise(F.lit(LAG_BAND_LAST))
    groups = interventions.groupBy(band_expr.alias("lag_band")).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return groups.select("lag_band", "row_count", pct("row_count", total).alias("share_pct")).orderBy(
        "lag_band"
    )
