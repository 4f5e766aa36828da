"""Each streaming job ends with the same result as the batch computation over all rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from replay import replay

from atelier import schemas
from atelier.functions import round2
from atelier.operators import state
from atelier.streaming import interventions as streams


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_dedup_keeps_first_delivery(spark, small, scratch):
    stream, table = replay(spark, small, schemas.INTERVENTIONS, f"{scratch}/feed")
    streams.start_dedup(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = streams.dedup_result(spark, f"{scratch}/out")
    want = state.first_versions(table, schemas.INTERVENTIONS)
    cols = schemas.data_columns(schemas.INTERVENTIONS) + ["first_ingested_at"]
    assert _rows(got, cols) == _rows(want, cols)


def test_running_mttr(spark, small, scratch):
    stream, table = replay(spark, small, schemas.INTERVENTIONS, f"{scratch}/feed")
    streams.start_mttr_by_type(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    want = table.groupBy("intervention_type").agg(
        F.count("duration_hours").alias("intervention_count"), round2(F.avg("duration_hours")).alias("mean_duration_hours")
    )
    cols = ["intervention_type", "intervention_count", "mean_duration_hours"]
    assert _rows(got.fillna("~", ["intervention_type"]), cols) == _rows(want.fillna("~", ["intervention_type"]), cols)


def test_running_mttr_keeps_only_totals(spark, scratch):
    """After a restart the mean covers all rows, and what is kept between batches has one row per type."""
    columns = "intervention_type string, duration_hours double"
    os.makedirs(f"{scratch}/feed")
    stream = spark.readStream.schema(columns).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed")
    for rows in ([("a", 1.0), ("a", 2.0), ("b", None)], [("a", 4.0), (None, 3.0)]):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        streams.start_mttr_by_type(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {("a", 3, 2.33), ("b", 0, None), (None, 1, 3.0)}
    assert not os.path.exists(f"{scratch}/ck/state")
    newest = sorted(os.listdir(f"{scratch}/ck/running-totals"))[-1]
    assert spark.read.parquet(f"{scratch}/ck/running-totals/{newest}").count() == 3


def test_daily_counts_with_lateness(spark, small, scratch):
    stream, table = replay(spark, small, schemas.INTERVENTIONS, f"{scratch}/feed", flush=True)
    counts, late = streams.start_daily_counts(stream, f"{scratch}/daily", f"{scratch}/late", f"{scratch}/ck")
    counts.awaitTermination()
    late.awaitTermination()
    got = streams.daily_counts_result(spark, f"{scratch}/daily", f"{scratch}/late")
    day = F.to_date("started_at")
    is_late = F.col(schemas.INGESTED_AT) > F.date_add(day, 8).cast("timestamp_ntz")
    want = (
        table.where(F.col("started_at").isNotNull())
        .groupBy(day.alias("day"))
        .agg(
            F.count_if(~is_late).alias("interventions"),
            F.count_if(is_late).alias("late_rows"),
            F.coalesce(F.sum(F.when(~is_late, F.col("duration_hours"))), F.lit(0.0)).alias("total_hours"),
        )
    )
    cols = ["day", "interventions", "late_rows"]
    assert _rows(got, cols) == _rows(want, cols)
    hours = {r.day: r.total_hours for r in got.collect()}
    for r in want.collect():
        assert hours[r.day] == pytest.approx(r.total_hours)


def test_open_orders(spark, small, scratch):
    stream, table = replay(spark, small, schemas.WORK_ORDERS, f"{scratch}/feed")
    streams.start_open_orders(spark, stream, f"{scratch}/state", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    latest = table.where(F.col("work_order_id").isNotNull()).groupBy("work_order_id").agg(
        F.max(F.struct(F.col(schemas.INGESTED_AT).alias("_t"), F.col(schemas.SOURCE_FILE).alias("_f"),
                       *[F.col(c) for c in schemas.data_columns(schemas.WORK_ORDERS)])).alias("v")
    )
    want = streams.open_orders_by_equipment(latest)
    cols = ["equipment_id", "open_orders", "oldest_open_creation"]
    assert _rows(got, cols) == _rows(want, cols)


def test_enrichment_keeps_every_row(spark, small, scratch):
    stream, table = replay(spark, small, schemas.INTERVENTIONS, f"{scratch}/feed")
    orders = state.latest_versions(table.sparkSession.read.parquet(f"{small}/work_orders.parquet"), schemas.WORK_ORDERS)
    equipment = state.latest_versions(table.sparkSession.read.parquet(f"{small}/equipments.parquet"), schemas.EQUIPMENTS)
    streams.start_enrichment(stream, orders, equipment, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == table.count()


def test_restart_from_checkpoint_counts_once(spark, small, scratch):
    """Stop after the early months, add the rest, resume: same result as one run."""
    import shutil

    full = f"{scratch}/all"
    stream, table = replay(spark, small, schemas.INTERVENTIONS, full, flush=True)
    batches = sorted(os.listdir(full))
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    half = [b for b in batches if b.startswith("batch=")][:10]
    for b in half:
        shutil.copytree(f"{full}/{b}", f"{feed}/{b}")
    source = spark.readStream.schema(schemas.base_schema(schemas.INTERVENTIONS).add("batch", "string")).option(
        "maxFilesPerTrigger", 1
    )
    for round_ in (1, 2):
        if round_ == 2:
            for b in batches:
                if b.startswith("batch=") and b not in half:
                    shutil.copytree(f"{full}/{b}", f"{feed}/{b}")
        s = source.parquet(feed).drop("batch")
        counts, late = streams.start_daily_counts(s, f"{scratch}/daily", f"{scratch}/late", f"{scratch}/ck")
        counts.awaitTermination()
        late.awaitTermination()
        streams.start_dedup(s, f"{scratch}/dedup", f"{scratch}/ck_dedup").awaitTermination()
    got = streams.daily_counts_result(spark, f"{scratch}/daily", f"{scratch}/late")
    day = F.to_date("started_at")
    is_late = F.col(schemas.INGESTED_AT) > F.date_add(day, 8).cast("timestamp_ntz")
    want = (
        table.where(F.col("started_at").isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.count_if(~is_late).alias("interventions"), F.count_if(is_late).alias("late_rows"))
    )
    assert _rows(got, ["day", "interventions", "late_rows"]) == _rows(want, ["day", "interventions", "late_rows"])
    dedup = streams.dedup_result(spark, f"{scratch}/dedup")
    assert dedup.count() == dedup.select("intervention_id").distinct().count()
    assert dedup.count() == table.where(F.col("intervention_id").isNotNull()).select("intervention_id").distinct().count()


def test_stored_codes_are_read_once(spark, scratch, monkeypatch):
    """Each batch sees the codes of all batches before it, also after the cached parts were read again as one."""
    monkeypatch.setattr(streams, "MAX_PARTS", 2)
    stored = streams._StoredRows(f"{scratch}/codes", "code string, n int, batch long", ["code"])
    assert stored.before(spark, 0).count() == 0
    for batch in range(4):
        spark.createDataFrame([(f"c{batch}", batch)], "code string, n int").write.parquet(f"{scratch}/codes/batch={batch}")
        known = stored.before(spark, batch + 1)
        assert sorted(r.code for r in known.collect()) == [f"c{i}" for i in range(batch + 1)]
        assert len(stored.parts) == (1, 2, 1, 2)[batch]
