"""Reports on empty tables, zero totals and missing periods, and values and rows that are easily lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from atelier import schemas
from atelier.operators import kpi
from atelier.sources import landing
from atelier.streaming import interventions as streams

UNIFIED = "equipment_id string, equipment_type string, location string, intervention_id string, creation_date date, total_cost double"


def test_pareto_of_zero_costs(spark):
    rows = spark.createDataFrame([("E1", "Pompe", "A", "I1", None, 0.0)], UNIFIED)
    got = kpi.cost_pareto_equipment(rows).first()
    assert (got.cumulative_pct, got.in_top_80) == (None, False)


def test_rollup_of_nothing_has_an_overall_row(spark):
    got = kpi.cost_rollup_location_type(spark.createDataFrame([], UNIFIED)).collect()
    assert [tuple(r) for r in got] == [("all", None, None, None, 0)]


def test_no_change_over_a_missing_quarter(spark):
    days = [dt.date(2023, 11, 1), dt.date(2024, 1, 5), dt.date(2024, 8, 1)]
    rows = [("E1", "Pompe", "A", f"I{i}", day, 10.0 * (i + 1)) for i, day in enumerate(days)]
    got = kpi.equipment_type_cost_trend(spark.createDataFrame(rows, UNIFIED)).collect()
    assert [(r.quarter, r.change_on_previous) for r in got] == [("2023-Q4", None), ("2024-Q1", 10.0), ("2024-Q3", None)]


def test_number_with_a_carriage_return_is_no_number(spark):
    text = spark.createDataFrame([("3",), ("3\r",), ("3\n",)], "v string")
    assert [r[0] for r in text.select(F.col("v").rlike(landing.DECIMAL_PATTERN)).collect()] == [True, False, False]


def test_daily_counts_keep_rows_loaded_out_of_order(spark, scratch):
    schema = schemas.base_schema(schemas.INTERVENTIONS)
    start = dt.datetime(2024, 3, 1, 8)
    # Made-up load days after the start: the third file arrives out of order, after its day is final.
    for number, load in enumerate([1, 30, 3, 40]):
        row = {f.name: None for f in schema.fields} | {"intervention_id": f"I{number}", "started_at": start, "duration_hours": 2.0}
        row[schemas.INGESTED_AT] = start + dt.timedelta(days=load)
        frame = spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        for _ in range(2):
            stream = spark.readStream.schema(schema).parquet(f"{scratch}/feed")
            for query in streams.start_daily_counts(stream, f"{scratch}/daily", f"{scratch}/late", f"{scratch}/ck"):
                query.awaitTermination()
    got = streams.daily_counts_result(spark, f"{scratch}/daily", f"{scratch}/late").collect()
    assert [(r.interventions, r.late_rows, r.total_hours) for r in got] == [(2, 2, 4.0)]
