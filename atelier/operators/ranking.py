"""Global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here
the rows are range-partitioned by the sort keys, numbered and summed inside
each partition, and then shifted by the counts and sums of all earlier
partitions. The offsets table has one row per partition, so broadcasting it
is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import workspace

_PART = "_range_part"


def global_running_total(
    df: DataFrame,
    order: list[Column],
    value: str,
    rank_col: str = "rank",
    total_col: str = "running_total",
    grand_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a gap-free ``rank_col`` (1, 2, 3... in ``order``) and the running sum of ``value``.

    ``order`` must be a total order (end it with a unique key) for ranks to be
    deterministic. ``grand_col``, if given, receives the sum over all rows.
    The range-partitioned rows are written once to a new folder in the shared
    work folder, with their partition number, so both passes see the same
    partition bounds and the input is computed only once.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = workspace(spark, "ranked")
    df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    inside = Window.partitionBy(_PART).orderBy(*order)
    local = ranged.withColumns(
        {
            "_local_rank": F.row_number().over(inside),
            "_local_total": F.sum(value).over(
                inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
        .select(
            _PART,
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_offset"),
            F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_total_offset"),
            F.sum("_s").over(Window.partitionBy()).alias("_grand_total"),
        )
    )
    added = {
        rank_col: (F.col("_local_rank") + F.col("_rank_offset")).cast("long"),
        total_col: F.col("_local_total") + F.col("_total_offset"),
    }
    if grand_col:
        added[grand_col] = F.col("_grand_total")
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumns(added)
        .drop(_PART, "_local_rank", "_local_total", "_rank_offset", "_total_offset", "_grand_total")
    )


def running_totals_by_key(df: DataFrame, key: str, order: list[Column], value: str, rank_col: str, before_col: str) -> DataFrame:
    """Add each row's rank (1, 2, 3...) within its ``key`` and the sum of ``value`` over the rows before it there.

    ``order`` must be a total order within a key. Rows are range-partitioned by key
    and order, so a key with a third of all rows spreads over many tasks; each part
    of a key then continues from the counts and sums of its earlier parts. Those
    are one row per part and key.
    """
    spark = df.sparkSession
    path = workspace(spark, "ranked-by-key")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, F.col(key), *order).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    inside = Window.partitionBy(_PART, key).orderBy(*order)
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy(_PART, key)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
        .select(
            _PART,
            key,
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank_offset"),
            F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_total_offset"),
        )
    )
    upto = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({"_local_rank": F.row_number().over(inside), "_local_before": upto - F.col(value)})
    return (
        local.join(parts, [_PART, key])
        .withColumns({rank_col: F.col("_local_rank") + F.col("_rank_offset"), before_col: F.col("_local_before") + F.col("_total_offset")})
        .drop(_PART, "_local_rank", "_local_before", "_rank_offset", "_total_offset")
    )


def run_starts(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    time_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Rows that open a run of equal ``value`` (NULL equal to NULL) per ``key`` in ``order``, with the next opening.

    Adds ``_next_time``: ``time_col`` of the next opening row of the same key
    (NULL for the last run). ``order`` columns sort ascending with NULL first
    and must make rows of a key distinct.

    Rows are range-partitioned by (key, order), so a key with a third of all
    rows spreads over many partitions. Changes are found inside each
    partition; the first row of a partition compares with the last value of
    the same key in the nearest earlier partition, and the last opening of a
    partition takes the first opening of the nearest later one. Those lookups
    run on tables with one row per (partition, key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    path = workspace(spark, "runs")
    df.repartitionByRange(n, *sort).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    rank = F.struct(*[F.col(c) for c in order])

    inside = Window.partitionBy(_PART, key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.withColumns({"_rn": F.row_number().over(inside), "_prev": F.lag(value).over(inside)})
    per_part = ranged.groupBy(_PART, key).agg(F.max_by(value, rank).alias("_last"))
    along = Window.partitionBy(key).orderBy(_PART)
    edges = per_part.select(
        _PART, key, F.lag("_last").over(along).alias("_before"), F.lag(_PART).over(along).isNotNull().alias("_has_before")
    )
    first_row = F.col("_rn") == 1
    opens = (~first_row & ~F.col(value).eqNullSafe(F.col("_prev"))) | (
        first_row & (~F.col("_has_before") | ~F.col(value).eqNullSafe(F.col("_before")))
    )
    starts = local.join(edges, [_PART, key], "inner").where(opens).drop("_rn", "_prev", "_before", "_has_before")

    starts = starts.withColumn("_next_local", F.lead(time_col).over(inside))
    firsts = starts.groupBy(_PART, key).agg(F.min_by(time_col, rank).alias("_first"))
    later = (
        per_part.select(_PART, key)
        .join(firsts, [_PART, key], "left")
        .withColumn(
            "_next_part",
            F.first("_first", ignorenulls=True).over(along.rowsBetween(1, Window.unboundedFollowing)),
        )
        .select(_PART, key, "_next_part")
    )
    return (
        starts.join(later, [_PART, key], "inner")
        .withColumn("_next_time", F.coalesce(F.col("_next_local"), F.col("_next_part")))
        .drop(_PART, "_next_local", "_next_part")
    )
