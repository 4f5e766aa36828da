"""Streaming jobs over the intervention and work-order streams.

Each function takes a streaming DataFrame with the base-table columns (rows
arriving in load order, for example ``spark.readStream.table(...)`` over the
table the loader appends to) and the folders it writes to, starts a query
and returns it. Results are Parquet folders; every job keeps its progress in
its own checkpoint, so a restart neither loses nor double counts rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from atelier import config, schemas
from atelier.functions import round2
from atelier.operators.enrich import intervention_columns
from atelier.session import path_exists

# Days after the end of its start day within which an intervention still counts.
LATENESS_DAYS = 7


def _start(df: DataFrame, checkpoint: str, name: str, once: bool):
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer


# ------------------------------------------------------------ daily counts


def _late(df: DataFrame) -> DataFrame:
    deadline = F.date_add(F.to_date("started_at"), 1 + LATENESS_DAYS)
    return df.withColumns(
        {
            "day": F.to_date("started_at"),
            "_deadline": deadline.cast("timestamp_ntz"),
            "_late": F.col(schemas.INGESTED_AT) > deadline.cast("timestamp_ntz"),
        }
    )


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("interventions", T.LongType()),
        T.StructField("total_hours", T.DoubleType()),
    ]
)


PARTIAL_SCHEMA = T.StructType([*DAILY_SCHEMA.fields, T.StructField("clock", T.TimestampNTZType()), T.StructField("batch", T.LongType())])


def _day_closer(final_path: str, partial_path: str):
    """Per micro-batch: store its counts per day, then append what became final.

    The clock is the latest load time so far. A day that it passes is appended
    with all its rows. On-time rows that are delivered out of order after that
    are appended as another part of their day. Both follow from the stored
    counts of this batch and those before it, so a repeated batch overwrites its
    own parts with the same rows.
    """

    def close(batch: DataFrame, batch_id: int) -> None:
        on_time = ~F.coalesce(F.col("_late"), F.lit(True))
        counts = _late(batch).groupBy("day").agg(
            F.count_if(on_time).alias("interventions"),
            F.coalesce(F.sum(F.when(on_time, F.col("duration_hours"))), F.lit(0.0)).alias("total_hours"),
            F.max(F.col(schemas.INGESTED_AT).cast("timestamp_ntz")).alias("clock"),
        )
        counts.write.mode("overwrite").parquet(f"{partial_path}/batch={batch_id}")
        parts = batch.sparkSession.read.schema(PARTIAL_SCHEMA).parquet(partial_path).where(F.col("batch") <= batch_id)
        own = F.col("batch") == batch_id
        now, before = parts.agg(F.max("clock"), F.max(F.when(~own, F.col("clock")))).first()
        deadline = F.date_add("day", 1 + LATENESS_DAYS).cast("timestamp_ntz")
        was_final = F.coalesce(deadline < F.lit(before).cast("timestamp_ntz"), F.lit(False))
        final = parts.where(deadline < F.lit(now).cast("timestamp_ntz")).where(own | ~was_final)
        days = final.groupBy("day").agg(F.sum("interventions").alias("interventions"), F.sum("total_hours").alias("total_hours"))
        days.where("interventions > 0").write.mode("overwrite").parquet(f"{final_path}/batch={batch_id}")

    return close


def start_daily_counts(
    stream: DataFrame, final_path: str, late_path: str, checkpoint: str, once: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Count interventions per start day, appending each day once it is final.

    A row is late when it was loaded more than seven days after the end of its
    start day; late rows go to ``late_path`` instead of the counts. A day is
    final once a load time beyond that deadline has arrived. Every row with a
    start is in exactly one of the two, in whatever order rows arrive; rows
    without a start only advance the clock. Returns the counting query and the
    late-row query.
    """
    counts = (
        _start(stream, f"{checkpoint}/counts", "daily_counts", once)
        .foreachBatch(_day_closer(final_path, f"{checkpoint}/partial-counts"))
        .start()
    )
    late_rows = _late(stream.where(F.col("started_at").isNotNull())).where(F.col("_late")).drop(
        "_deadline", "_late"
    )
    late = (
        _start(late_rows, f"{checkpoint}/late", "daily_late_rows", once)
        .format("parquet")
        .option("path", late_path)
        .outputMode("append")
        .start()
    )
    return counts, late


def daily_counts_result(spark: SparkSession, final_path: str, late_path: str) -> DataFrame:
    """Final per-day table: appended day counts with the late rows set aside for each day."""
    final = spark.read.schema(DAILY_SCHEMA).parquet(final_path).groupBy("day").agg(
        F.sum("interventions").alias("interventions"), F.sum("total_hours").alias("total_hours")
    )
    late_schema = schemas.base_schema(schemas.INTERVENTIONS).add("day", T.DateType())
    late = spark.read.schema(late_schema).parquet(late_path).groupBy("day").agg(
        F.count(F.lit(1)).alias("late_rows")
    )
    return final.join(late, "day", "full").select(
        "day",
        F.coalesce("interventions", F.lit(0)).cast("long").alias("interventions"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce("total_hours", F.lit(0.0)).alias("total_hours"),
    )


# ------------------------------------------------------------------ dedup

_IV_COLS = schemas.data_columns(schemas.INTERVENTIONS)

DEDUP_SCHEMA = schemas.struct_type(
    schemas.INTERVENTION_FIELDS + (("first_ingested_at", T.TimestampNTZType()),)
)


#: Cached parts of stored rows after which they are read again as one.
MAX_PARTS = 16


class _StoredRows:
    """The rows that earlier micro-batches of a query stored, dealt by their key and cached.

    Each micro-batch looks up its keys among all stored ones. These are shuffled
    once, when the next batch first needs them, and stay cached in memory or on
    local disk, so a batch only shuffles its own rows. After a restart they are
    read from ``path`` again.
    """

    def __init__(self, path: str, schema: str | T.StructType, columns: list[str]):
        self.path, self.schema, self.columns = path, schema, columns
        self.parts: list[DataFrame] = []
        self.next_batch = 0

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """``columns`` of what the batches before ``batch_id`` stored, dealt by the first of them."""
        if self.next_batch < batch_id and path_exists(spark, self.path):
            if len(self.parts) >= MAX_PARTS:
                for part in self.parts:
                    part.unpersist()
                self.parts, self.next_batch = [], 0
            stored = spark.read.schema(self.schema).parquet(self.path)
            new = stored.where((F.col("batch") >= self.next_batch) & (F.col("batch") < batch_id)).select(*self.columns)
            partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            self.parts.append(new.repartition(partitions, self.columns[0]).persist())
            self.next_batch = batch_id
        if not self.parts:
            return spark.createDataFrame([], self.schema).select(*self.columns)
        return reduce(DataFrame.unionByName, self.parts)


def start_dedup(stream: DataFrame, out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the first delivery of each intervention code; later copies are dropped however late.

    Each micro-batch is reduced to its first row per code, by load time, source
    file and then the data columns, and appended without the codes that earlier
    batches stored. A repeated batch overwrites its own part. Read the result
    with :func:`dedup_result`.
    """
    order = [schemas.INGESTED_AT, schemas.SOURCE_FILE, *_IV_COLS]
    stored = _StoredRows(out_path, DEDUP_SCHEMA, ["intervention_id"])

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        known = stored.before(batch.sparkSession, batch_id).withColumn("_known", F.lit(True))
        # The hash table is made of the batch, one row per code, and the stored codes pass by it unsorted.
        first = (
            batch.where(F.col("intervention_id").isNotNull())
            .groupBy("intervention_id")
            .agg(F.min(F.struct(*order)).alias("first"))
            .hint("shuffle_hash")
            .join(known, "intervention_id", "left")
            .where(F.col("_known").isNull())
        )
        first.select(
            *[F.col(f"first.{c}") for c in _IV_COLS], F.col(f"first.{schemas.INGESTED_AT}").alias("first_ingested_at")
        ).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return _start(stream, checkpoint, "dedup_interventions", once).foreachBatch(keep_first).start()


def dedup_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The first delivery of each intervention code that :func:`start_dedup` has stored."""
    return spark.read.schema(DEDUP_SCHEMA).parquet(out_path).select(*DEDUP_SCHEMA.names)


# ------------------------------------------------------------ running MTTR


RUNNING_SCHEMA = "intervention_type string, intervention_count long, total_hours double"


def start_mttr_by_type(stream: DataFrame, out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep a running count and mean duration per intervention type, rewritten after each batch.

    The running totals have one row per type. Each micro-batch adds its own to
    those of the batch before it and stores them as a new version, so a repeated
    batch rewrites the same version.
    """
    totals_path = f"{checkpoint}/running-totals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = batch.groupBy("intervention_type").agg(
            F.count("duration_hours").alias("intervention_count"), F.sum("duration_hours").alias("total_hours")
        )
        previous = _previous_version(spark, totals_path, batch_id)
        if previous is not None:
            totals = (
                totals.unionByName(spark.read.schema(RUNNING_SCHEMA).parquet(previous))
                .groupBy("intervention_type")
                .agg(F.sum("intervention_count").alias("intervention_count"), F.sum("total_hours").alias("total_hours"))
            )
        target = f"{totals_path}/v{batch_id:012d}"
        totals.write.mode("overwrite").parquet(target)
        spark.read.schema(RUNNING_SCHEMA).parquet(target).select(
            "intervention_type",
            "intervention_count",
            round2(F.try_divide("total_hours", "intervention_count")).alias("mean_duration_hours"),
        ).write.mode("overwrite").parquet(out_path)

    return _start(stream, checkpoint, "mttr_by_type", once).foreachBatch(publish).start()


# -------------------------------------------------------------- enrichment


def start_enrichment(
    stream: DataFrame,
    order_state: DataFrame,
    equipment_state: DataFrame,
    out_path: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Append each streamed intervention with its order's type and equipment, and cost bands.

    The lookups are static current-state tables; unknown orders or equipment
    keep the row with NULL attributes.
    """
    orders = order_state.select("work_order_id", "work_order_type", "equipment_id")
    equipment = equipment_state.select("equipment_id", "equipment_type")
    cols = intervention_columns()
    enriched = (
        stream.join(orders, "work_order_id", "left")
        .join(equipment, "equipment_id", "left")
        .select(
            "intervention_id",
            "started_at",
            "work_order_id",
            "work_order_type",
            "equipment_id",
            "equipment_type",
            cols["total_cost"].alias("total_cost"),
            cols["cost_category"].alias("cost_category"),
            cols["duration_category"].alias("duration_category"),
        )
    )
    return (
        _start(enriched, checkpoint, "enrich_interventions", once)
        .format("parquet")
        .option("path", out_path)
        .outputMode("append")
        .start()
    )


# ------------------------------------------------------------- open orders

_WO_COLS = schemas.data_columns(schemas.WORK_ORDERS)

VERSION_SCHEMA = (
    "work_order_id string, loaded timestamp_ntz, source string, equipment_id string, creation_date date, is_open boolean"
)


def _earlier_batches(spark: SparkSession, path: str, schema: str | T.StructType, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` stored under ``path``; no rows if there are none."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch") < batch_id).drop("batch")


def _is_open():
    return F.col("completion_date").isNull() & ~F.coalesce(
        F.col("status") == F.lit(config.STATUS_CANCELLED), F.lit(False)
    )


def _open_order_changes(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Changes of open orders, (equipment_id, creation_date, delta), by the order versions of a micro-batch.

    The newest version of each order in the batch is stored under ``path``:
    the last by load time, source file and then the data columns, NULL lowest.
    Across batches the load time and file decide, since one file never spans
    two batches. A newer version takes back what the stored one counted for.
    """
    spark = batch.sparkSession
    order = [schemas.INGESTED_AT, schemas.SOURCE_FILE, *_WO_COLS]
    newest = (
        batch.where(F.col("work_order_id").isNotNull())
        .groupBy("work_order_id")
        .agg(F.max(F.struct(*order)).alias("v"))
        .select("v.*")
    )
    newest.select(
        "work_order_id",
        F.col(schemas.INGESTED_AT).alias("loaded"),
        F.col(schemas.SOURCE_FILE).alias("source"),
        "equipment_id",
        "creation_date",
        _is_open().alias("is_open"),
    ).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    version = F.struct("loaded", "source", "equipment_id", "creation_date", "is_open")
    new = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/batch={batch_id}").select("work_order_id", version.alias("new"))
    old = (
        _earlier_batches(spark, path, VERSION_SCHEMA, batch_id)
        .join(new, "work_order_id", "left_semi")
        .groupBy("work_order_id")
        .agg(F.max(version).alias("old"))
    )
    newer = F.col("old").isNull() | (F.struct("new.loaded", "new.source") > F.struct("old.loaded", "old.source"))
    changed = new.join(old, "work_order_id", "left").where(newer)
    parts = [changed.select(f"{side}.*", F.lit(delta).alias("delta")) for side, delta in (("old", -1), ("new", 1))]
    return (
        parts[0].unionByName(parts[1])
        .where(F.col("is_open") & F.col("equipment_id").isNotNull())
        .select("equipment_id", "creation_date", "delta")
    )


def open_orders_by_equipment(order_versions: DataFrame) -> DataFrame:
    """Open orders and the oldest open creation date per equipment, from per-order latest versions."""
    v = order_versions.select("v.*")
    return (
        v.where(_is_open() & F.col("equipment_id").isNotNull())
        .groupBy("equipment_id")
        .agg(F.count(F.lit(1)).alias("open_orders"), F.min("creation_date").alias("oldest_open_creation"))
    )


def start_open_orders(
    spark: SparkSession, stream: DataFrame, state_path: str, out_path: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Track open orders per equipment as new order versions arrive.

    Each batch stores the newest version of its orders and compares it with the
    stored ones, which yields +1/-1 changes per (equipment, creation day). It folds its changes into a
    count table keyed by (equipment, creation day) — bounded by the calendar,
    not by the number of orders — written as a new version per batch id, so a
    replayed batch rewrites the same folder; the per-equipment result is then
    rewritten from it. An order closed or cancelled by a later version stops
    counting.
    """
    count_schema = T.StructType(
        [
            T.StructField("equipment_id", T.StringType()),
            T.StructField("creation_date", T.DateType()),
            T.StructField("open_orders", T.LongType()),
        ]
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        deltas = _open_order_changes(batch, batch_id, f"{state_path}/orders")
        changes = deltas.groupBy("equipment_id", "creation_date").agg(F.sum("delta").alias("open_orders"))
        previous = _previous_version(spark, state_path, batch_id)
        if previous is not None:
            changes = changes.unionByName(spark.read.schema(count_schema).parquet(previous))
        counts = (
            changes.groupBy("equipment_id", "creation_date")
            .agg(F.sum("open_orders").cast("long").alias("open_orders"))
            .where(F.col("open_orders") != 0)
        )
        target = f"{state_path}/v{batch_id:012d}"
        counts.write.mode("overwrite").parquet(target)
        stored = spark.read.schema(count_schema).parquet(target)
        stored.groupBy("equipment_id").agg(
            F.sum("open_orders").cast("long").alias("open_orders"),
            F.min("creation_date").alias("oldest_open_creation"),
        ).write.mode("overwrite").parquet(out_path)

    return _start(stream, checkpoint, "open_orders", once).foreachBatch(merge).start()


def _previous_version(spark: SparkSession, state_path: str, batch_id: int) -> str | None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(state_path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    names = sorted(
        s.getPath().getName()
        for s in fs.listStatus(jvm_path)
        if s.getPath().getName().startswith("v") and int(s.getPath().getName()[1:]) < batch_id
    )
    return f"{state_path}/{names[-1]}" if names else None
