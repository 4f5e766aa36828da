"""Current-state reduction, merges, status history and deduplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from atelier import schemas
from atelier.operators import state
from atelier.plans import jobs


def _eq_rows(spark):
    t1, t2, t3 = (dt.datetime(2024, 1, d, 2) for d in (1, 2, 3))
    base = ("N", "T", "L", "M", "MX", "S", dt.date(2020, 1, 1), "Critique")
    rows = [
        ("E1",) + base + ("En service", None, "f1.csv", t1),
        ("E1",) + base + ("En service", None, "f1.csv", t1),
        ("E1",) + base + ("Arrêté", None, "f2.csv", t2),
        ("E1",) + base + ("Arrêté", None, "f2_renvoi.csv", t3),
        ("E1",) + base + ("En service", None, "f3.csv", t3),
        ("E2",) + base + (None, None, "f1.csv", t1),
        (None,) + base + ("En service", None, "f1.csv", t1),
    ]
    return spark.createDataFrame(rows, schemas.base_schema(schemas.EQUIPMENTS))


def test_jobs_merge_into_stored_tables(spark, scratch):
    """Later loads merge into the stored version, and merging the same rows again changes nothing."""
    cut = dt.datetime(2024, 1, 2)
    df = _eq_rows(spark)
    for name in ("early", "all"):
        for entity in schemas.ENTITIES:
            rows = df if entity == schemas.EQUIPMENTS else spark.createDataFrame([], schemas.base_schema(entity))
            rows = rows.where(F.col("_ingested_at") < cut) if name == "early" else rows
            rows.write.parquet(f"{scratch}/{name}/{entity}.parquet")

    def found(job, store, out, **options):
        return sorted(map(str, job(spark, f"{scratch}/{store}", f"{scratch}/{out}", **options).collect()))

    for job in (jobs.latest_equipment_state, jobs.equipment_status_history):
        name = job.__name__
        whole = found(job, "all", f"{name}-whole")
        found(job, "early", f"{name}-1")
        merged = {"previous": f"{scratch}/{name}-1", "since": str(cut)}
        assert found(job, "all", f"{name}-2", **merged) == whole
        assert found(job, "all", f"{name}-3", **merged) == whole
    again = found(jobs.latest_equipment_state, "all", "again", previous=f"{scratch}/latest_equipment_state-2")
    assert again == found(jobs.latest_equipment_state, "all", "afresh")


def test_latest_version_ignores_order_and_partitioning(spark):
    df = _eq_rows(spark)
    a = sorted(tuple(r) for r in state.latest_versions(df, schemas.EQUIPMENTS).collect())
    b = sorted(tuple(r) for r in state.latest_versions(df.repartition(5).orderBy(F.rand(3)), schemas.EQUIPMENTS).collect())
    assert a == b
    latest = {r.equipment_id: r for r in state.latest_versions(df, schemas.EQUIPMENTS).collect()}
    assert set(latest) == {"E1", "E2"}
    assert latest["E1"].last_source_file == "f3.csv" and latest["E1"].status == "En service"


def test_merge_in_splits_equals_one_merge(spark):
    df = _eq_rows(spark)
    one = state.merge_latest(None, df, schemas.EQUIPMENTS)
    first = state.merge_latest(None, df.where(F.col("_ingested_at") < dt.datetime(2024, 1, 2)), schemas.EQUIPMENTS)
    split = state.merge_latest(first, df.where(F.col("_ingested_at") >= dt.datetime(2024, 1, 2)), schemas.EQUIPMENTS)
    again = state.merge_latest(split, df, schemas.EQUIPMENTS)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_status_history_periods(spark):
    got = sorted(
        (r.equipment_id, r.status, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
        for r in state.equipment_status_history(_eq_rows(spark)).collect()
    )
    assert got == [
        ("E1", "Arrêté", 2, 3, False),
        ("E1", "En service", 1, 2, False),
        ("E1", "En service", 3, None, True),
        ("E2", None, 1, None, True),
    ]


def test_status_runs_match_a_window_per_equipment(spark):
    from atelier.operators.state import _status_runs

    cols = schemas.data_columns(schemas.EQUIPMENTS)
    rows = _eq_rows(spark).where(F.col("equipment_id").isNotNull()).select(
        *cols, F.col("_ingested_at").alias("_t"), F.col("_source_file").alias("_f")
    ).distinct()

    def key(r):
        return (r.equipment_id, r.valid_from, str(r.status), r.valid_to, r.is_current)

    w = Window.partitionBy("equipment_id").orderBy(*[F.col(c).asc_nulls_first() for c in ["_t", "_f", *cols]])
    plain = (
        rows.withColumns({"_rn": F.row_number().over(w), "_prev": F.lag("status").over(w)})
        .where((F.col("_rn") == 1) | ~F.col("status").eqNullSafe(F.col("_prev")))
        .withColumn("valid_to", F.lead("_t").over(w))
        .select("equipment_id", "status", F.col("_t").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    )
    assert sorted(map(key, _status_runs(rows).collect())) == sorted(map(key, plain.collect()))


def test_status_history_merge_matches_rebuild(spark):
    df = _eq_rows(spark)
    cut = dt.datetime(2024, 1, 2)
    old, new = df.where(F.col("_ingested_at") < cut), df.where(F.col("_ingested_at") >= cut)
    history = state.equipment_status_history(old)
    current = state.latest_versions(old, schemas.EQUIPMENTS)
    merged = state.merge_status_history(history, current, new)
    rebuilt = state.equipment_status_history(df)
    def key(r):
        return (r.equipment_id, r.valid_from, r.status, r.valid_to, r.is_current)

    assert sorted(map(key, merged.collect())) == sorted(map(key, rebuilt.collect()))


def test_status_runs_across_many_partitions(spark):
    """A hot equipment spread over many range partitions gives the same periods as a sequential scan."""
    import random

    from atelier.operators.ranking import run_starts

    rnd = random.Random(3)
    rows = []
    for eq, n in (("HOT", 3000), ("B", 40), ("C", 1)):
        status = "En service"
        for i in range(n):
            if rnd.random() < 0.02:
                status = rnd.choice(["En service", "Arrêté", None])
            rows.append((eq, status, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), f"f{i:05d}.csv"))
    df = spark.createDataFrame(rows, "equipment_id string, status string, _t timestamp_ntz, _f string")
    got = sorted(
        (r.equipment_id, r._t, r.status, r._next_time)
        for r in run_starts(df, "equipment_id", ["_t", "_f"], "status", "_t", partitions=37).collect()
    )
    want = []
    for eq in ("HOT", "B", "C"):
        seq = sorted((t, s) for e, s, t, _ in rows if e == eq)
        opens = [(t, s) for i, (t, s) in enumerate(seq) if i == 0 or s != seq[i - 1][1]]
        for i, (t, s) in enumerate(opens):
            want.append((eq, t, s, opens[i + 1][0] if i + 1 < len(opens) else None))
    assert got == sorted(want)
