"""Files with moved and further columns load by name, and the stored schema grows with them (all files made up)."""

from __future__ import annotations

import os

import pytest

from atelier import schemas
from atelier.sources import landing

NAMES = schemas.data_columns("interventions")
ROW = {"intervention_id": "N1", "work_order_id": "W1", "intervention_type": "Réglage", "started_at": "2025-07-01T10:00:00",
       "duration_hours": "1.5", "parts_cost": "0", "labor_cost": "80"}


@pytest.mark.parametrize(("line", "fields"), [("a,b", ["a", "b"]), ('"a,b",c', ["a,b", "c"]), ("", [""]), ('x"y,z"w,,"",', ["xy,zw", "", "", ""]), ('"open, to the end', ["open, to the end"])])
def test_commas_in_quotes(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(landing.split_quoted(df.line)).first()[0] == fields
