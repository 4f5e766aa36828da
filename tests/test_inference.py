"""Schema inference from landing files, kept between runs."""

from __future__ import annotations

import datetime as dt

from atelier.operators import inference
from atelier.sources import landing


def test_an_entity_that_arrives_later_is_inferred(spark, scratch):
    first = _files(spark, [("interventions_1.csv", "intervention_id,hours\nI1,2.5\n")])
    assert set(inference.infer_and_keep(spark, first, f"{scratch}/schemas")) == {"interventions"}
    later = _files(spark, [("interventions_2.csv", "other\nx\n"), ("work_orders_1.csv", "work_order_id,day\nW1,2025-01-31\n")])
    kept = inference.infer_and_keep(spark, later, f"{scratch}/schemas")
    assert kept["interventions"].simpleString() == "struct<intervention_id:string,hours:double>"
    assert kept["work_orders"].simpleString() == "struct<work_order_id:string,day:date>"


def _files(spark, rows):
    data = [(n, dt.datetime(2025, 7, 1), len(b), b) for n, b in rows]
    return spark.createDataFrame(data, "file_name string, modified_at timestamp_ntz, size_bytes long, body string")


def test_types_are_inferred_and_kept(spark, scratch):
    header = landing.expected_header("interventions")
    first = _files(spark, [
        ("interventions_1.csv", f"{header}\nIV1,WO1,X,2025-07-01T10:00:00,1.5,0,82.5\nIV2,,Y,2025-07-02T10:00:00,2,,50\n"),
        ("interventions_2.csv", f"{header}\nIV3,WO2,Z,not a time,3,1,2\n"),
    ])
    kept = inference.infer_and_keep(spark, first, f"{scratch}/schemas")
    types = {f.name: f.dataType.simpleString() for f in kept["interventions"].fields}
    assert types["duration_hours"] == "double" and types["labor_cost"] == "double"
    assert types["started_at"] == "string" and types["intervention_id"] == "string"

    other = _files(spark, [("interventions_3.csv", "a,b\n1,2\n")])
    again = inference.infer_and_keep(spark, other, f"{scratch}/schemas")
    assert again["interventions"] == kept["interventions"]
