"""KPIs and derived columns on hand-made rows whose answers are worked out by hand."""

from __future__ import annotations

import pytest
from fixtures import equipments, interventions, work_orders

from atelier.operators import enrich, explore, kpi, unify

AS_OF = "2025-01-01"


@pytest.fixture(scope="module")
def unified(spark):
    return unify.build_unified(equipments(spark), work_orders(spark), interventions(spark), AS_OF).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_equipment_bands(spark):
    got = {r.equipment_id: (r.age_years, r.age_category, r.criticality_score)
           for r in enrich.enrich_equipment(equipments(spark), AS_OF).collect()}
    assert got == {"A1": (1.9, "Neuf", 3), "A2": (2.0, "Récent", 2), "A3": (7.0, "Mature", 1), "A4": (None, "Ancien", 1)}


def test_delays_and_late_flag(spark):
    got = {r.work_order_id: (r.delay_days, r.is_delayed) for r in enrich.enrich_work_orders(work_orders(spark)).collect()}
    assert got == {"W1": (0, False), "W2": (4, True), "W3": (None, False), "W4": (None, False),
                   "W5": (None, False), "W6": (-2, False)}


def test_intervention_columns(spark):
    got = {r.intervention_id: (r.total_cost, r.cost_category, r.duration_category, r.has_parts, r.cost_per_hour)
           for r in enrich.enrich_interventions(interventions(spark)).collect()}
    assert got["N2"] == (100.0, "Moyen", "Moyenne", True, 50.0)
    assert got["N3"] == (10.0, "Faible", "Courte", True, None)
    assert got["N4"] == (300.0, "Elevé", "Longue", True, 50.0)
    assert got["N5"] == (None, "Elevé", "Longue", False, None)


def test_unified_rows(unified):
    got = unified.collect()
    assert len(got) == 7
    assert {r.equipment_id for r in got} == {"A1", "A2", "A3"}
    assert "W6" not in {r.work_order_id for r in got}
    idle = [r for r in got if r.intervention_id is None]
    assert {r.work_order_id for r in idle} == {"W3", "W5"}
    assert all(r.cost_category is None and r.has_parts is None for r in idle)


def test_on_time_rate(unified):
    assert rows(kpi.on_time_rate(unified)) == [(5, 4, 80.0, 1.0)]
    assert rows(kpi.on_time_rate_by_work_order(unified)) == [(3, 2, 66.67, 2.0)]
    assert rows(kpi.on_time_rate(unified, grain="work_order")) == [(3, 2, 66.67, 2.0)]


def test_mttr_and_cost(unified):
    assert rows(kpi.mttr(unified)) == [(2.25, 0.09, 4)]
    assert rows(kpi.maintenance_cost(unified)) == [(490.0, 122.5, 4, 490.0)]


def test_technicians(unified):
    assert rows(kpi.technician_performance(unified)) == [
        ("TECH_A", 2, 100.0, 1.0, 190.0),
        ("TECH_B", 2, 50.0, 6.0, 300.0),
    ]
    assert rows(kpi.technician_efficiency(unified)) == [("TECH_B", 50.0, 1), ("TECH_A", 65.0, 2)]


def test_mix_ratio_summary(unified):
    assert rows(kpi.maintenance_mix(unified)) == [
        ("Maintenance préventive", 3, 75.0, 63.33, 1.0),
        ("Maintenance corrective", 1, 25.0, 300.0, 6.0),
    ]
    assert rows(kpi.preventive_ratio(unified)) == [("A1", "Pump 1", 3, 1, 3.0), ("A2", "Fan 2", 0, 1, 0.0)]
    summary = kpi.executive_summary(unified)
    assert rows(summary) == [(3, 5, 5, 83.33, 2.25, 490.0, 122.5, 66.67)]
    assert rows(kpi.summary_shares(summary)) == [
        ("on_time", "on_time", 83.33),
        ("on_time", "late", 16.67),
        ("preventive_share", "preventive", 66.67),
        ("preventive_share", "corrective", 33.33),
    ]


def test_orders_counted_once(spark, unified):
    grain = "work_order"
    assert rows(kpi.on_time_by_priority(unified, grain)) == [("Normal", 2, 100.0), ("Très urgent", 1, 0.0)]
    assert rows(kpi.maintenance_mix(unified, grain)) == [
        ("Maintenance corrective", 1, 50.0, 300.0, 6.0),
        ("Maintenance préventive", 1, 50.0, 63.33, 1.0),
    ]
    assert rows(kpi.preventive_ratio(unified, grain)) == [("A1", "Pump 1", 1, 1, 1.0), ("A2", "Fan 2", 0, 1, 0.0)]
    assert rows(kpi.executive_summary(unified, grain)) == [(3, 5, 5, 75.0, 2.25, 490.0, 122.5, 50.0)]
    with pytest.raises(ValueError):
        kpi.maintenance_mix(unified, "order")
    # Made up: one late order of a single row beside an order of three rows, one of them late in a re-sent version.
    visits = [("W1", True), ("W2", False), ("W2", False), ("W2", True), ("W3", False)]
    df = spark.createDataFrame(
        [("T", "Terminé", w, late, 1.0, 1.0) for w, late in visits],
        "assigned_technician string, status string, work_order_id string, is_delayed boolean, duration_hours double, total_cost double",
    )
    assert rows(kpi.technician_performance(df))[0][:3] == ("T", 3, 60.0)
    assert rows(kpi.technician_performance(df, grain))[0][:3] == ("T", 3, 33.33)


def test_exploration(spark):
    wo = work_orders(spark)
    assert rows(explore.location_summary(equipments(spark))) == [(2, "North", 2)]
    assert rows(explore.busiest_month(wo)) == [("2024-01", 2)]
    cal = {r.work_order_id: (r.creation_month, r.creation_week) for r in explore.work_order_calendar(wo).collect()}
    assert cal["W5"] == ("2024-12", 1)
    assert rows(explore.delay_stats(wo)) == [(2 / 3, 1, 4)]


def test_empty_input_gives_nulls(spark):
    empty = unify.build_unified(
        equipments(spark).limit(0), work_orders(spark).limit(0), interventions(spark).limit(0), AS_OF
    )
    assert rows(kpi.on_time_rate(empty)) == [(0, None, None, None)]
    assert rows(kpi.mttr(empty)) == [(None, None, 0)]
    assert rows(kpi.maintenance_cost(empty)) == [(None, None, 0, None)]
    assert rows(explore.location_summary(equipments(spark).limit(0))) == [(0, None, None)]


def test_double_rounding_rule(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("T", i < 5) for i in range(11)], "t string, ok boolean").select(
        F.col("t").alias("assigned_technician"),
        F.lit("Terminé").alias("status"),
        (~F.col("ok")).alias("is_delayed"),
        F.lit("W").alias("work_order_id"),
        F.lit(None).cast("double").alias("duration_hours"),
        F.lit(None).cast("double").alias("total_cost"),
    )
    assert rows(kpi.technician_performance(df))[0][2] == 45.46


def test_repeats_multiply(spark):
    eq = equipments(spark)
    twice = unify.build_unified(eq.unionByName(eq), work_orders(spark), interventions(spark), AS_OF)
    assert twice.count() == 14
