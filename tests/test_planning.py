"""Planning reports on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from atelier.operators import planning

ORDERS = "work_order_id string, equipment_id string, work_order_type string, status string, priority string, creation_date date, planned_date date, completion_date date, assigned_technician string, estimated_hours double, actual_hours double"


def orders(spark, rows: list[dict]):
    names = [field.split()[0] for field in ORDERS.split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], ORDERS)


def test_double_bookings_split_at_midnight(spark):
    owned = orders(spark, [{"work_order_id": "A", "assigned_technician": "T"}, {"work_order_id": "B"}])
    work = [
        ("A", dt.datetime(2025, 1, 1, 22), 4.0),
        ("A", dt.datetime(2025, 1, 1, 23), 1.0),
        ("A", dt.datetime(2025, 1, 2, 2), 1.0),  # starts as the first one ends
        ("A", dt.datetime(2025, 1, 2, 8), float("nan")),
        ("A", dt.datetime(2025, 1, 3, 8), 0.0),
        ("A", None, 1.0),
        ("B", dt.datetime(2025, 1, 1, 22), 4.0),
    ]
    done = spark.createDataFrame(work, "work_order_id string, started_at timestamp_ntz, duration_hours double")
    got = planning.technician_double_bookings(done, owned).orderBy("day").collect()
    assert [tuple(r) for r in got] == [("T", dt.date(2025, 1, 1), 3.0, 2.0, 1.0), ("T", dt.date(2025, 1, 2), 3.0, 3.0, 0.0)]
    assert planning.technician_double_bookings(done.limit(0), owned).count() == 0


def test_late_order_drivers_without_orders_or_late_ones(spark):
    equipment = spark.createDataFrame([("E", "pump", None, "high")], "equipment_id string, equipment_type string, location string, criticality string")
    day = dt.date(2025, 1, 1)
    row = {"work_order_id": "A", "equipment_id": "E", "status": "Terminé", "completion_date": day, "planned_date": day, "priority": "Normal"}
    got = planning.late_order_drivers(orders(spark, [row]), equipment).collect()
    assert len(got) == 7  # three known attributes: each alone, in pairs and all together
    assert {(r.orders, r.late_orders, r.late_pct, r.lift) for r in got} == {(1, 0, 0.0, None)}
    assert planning.late_order_drivers(orders(spark, [row]).limit(0), equipment).count() == 0
