"""Small hand-made base tables with the awkward cases, built in the tests (all rows made up)."""

from __future__ import annotations

import datetime as dt

from atelier import schemas

T0 = dt.datetime(2024, 6, 1, 2, 0)


def _d(text):
    return dt.date.fromisoformat(text) if text else None


def equipments(spark):
    rows = [
        ("A1", "Pump 1", "Pump", "North", "M1", "X1", "SN1", "2023-01-20", "Critique", "En service"),
        ("A2", "Fan 2", "Fan", "North", "M1", "X2", "SN2", "2023-01-19", "Important", "Arrêté"),
        ("A3", "Pump 3", "Pump", "South", "M2", "X1", "SN3", "2018-01-01", "Standard", "En maintenance"),
        ("A4", "Fan 4", "Fan", "South", "M2", "X2", "SN4", None, None, "En service"),
    ]
    data = [r[:7] + (_d(r[7]),) + r[8:] + (None, "equipments_1.csv", T0) for r in rows]
    return spark.createDataFrame(data, schemas.base_schema(schemas.EQUIPMENTS))


def work_orders(spark):
    rows = [
        ("W1", "A1", "Maintenance préventive", "Terminé", "Normal", "2024-01-01", "2024-01-10", "2024-01-10", "TECH_A", 4.0, 5.0),
        ("W2", "A1", "Maintenance corrective", "Terminé", "Très urgent", "2024-01-15", "2024-01-16", "2024-01-20", "TECH_B", 2.0, 8.0),
        ("W3", "A2", "Maintenance corrective", "Terminé", "Urgent", "2024-02-01", "2024-02-05", None, "TECH_A", 3.0, None),
        ("W4", "A2", "Inspection", "En cours", "Faible", "2024-02-10", "2024-02-20", None, None, 1.0, None),
        ("W5", "A3", "Maintenance préventive", "Terminé", "Normal", "2024-12-30", None, "2024-12-31", "TECH_B", 2.0, 1.0),
        ("W6", "ZZ", "Maintenance corrective", "Terminé", "Urgent", "2024-03-01", "2024-03-05", "2024-03-03", "TECH_A", 1.0, 1.0),
    ]
    data = [r[:5] + (_d(r[5]), _d(r[6]), _d(r[7])) + r[8:] + (None, "work_orders_1.csv", T0) for r in rows]
    return spark.createDataFrame(data, schemas.base_schema(schemas.WORK_ORDERS))


def interventions(spark):
    start = dt.datetime(2024, 1, 2, 8, 0)
    rows = [
        ("N1", "W1", "Check", 1.0, 0.0, 80.0),
        ("N2", "W1", "Check", 2.0, 40.0, 60.0),
        ("N3", "W1", "Repair", 0.0, 10.0, 0.0),
        ("N4", "W2", "Repair", 6.0, 120.0, 180.0),
        ("N5", "W4", "Check", None, None, 30.0),
        ("N6", "W6", "Repair", 1.0, 5.0, 20.0),
    ]
    data = [(r[0], r[1], r[2], start, r[3], r[4], r[5], None, "interventions_1.csv", T0) for r in rows]
    return spark.createDataFrame(data, schemas.base_schema(schemas.INTERVENTIONS))
