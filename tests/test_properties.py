"""Properties that hold on any input: totals add up, layout does not matter."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from atelier.operators import explore, kpi, unify
from atelier.sources.tables import read_base_tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_base_tables(spark, os.path.join(data_dir, "odd"))


@pytest.fixture(scope="module")
def unified(tables):
    return unify.build_unified(tables.equipments, tables.work_orders, tables.interventions, "2025-07-01").cache()


def test_frequencies_add_up(tables):
    for df, key in ((tables.equipments, "location"), (tables.work_orders, "status"), (tables.interventions, "intervention_type")):
        assert explore.frequency(df, key).agg(F.sum("count")).first()[0] == df.count()


def test_group_costs_add_up(unified):
    total = unified.where(kpi.costed_rows()).agg(F.sum("total_cost")).first()[0]
    for part in (kpi.cost_by_equipment_type(unified), kpi.cost_by_criticality(unified)):
        assert part.agg(F.sum("total_cost")).first()[0] == pytest.approx(total, abs=0.01 * part.count())
    counts = kpi.mttr_by_equipment_type(unified).agg(F.sum("intervention_count")).first()[0]
    assert counts == kpi.mttr(unified).first().intervention_count


def test_rows_per_kept_order(tables, unified):
    # Each order row meets every equipment row of its equipment, and each pair
    # repeats once per intervention row of the order (at least once).
    equipment_rows = tables.equipments.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("m"))
    work_rows = tables.interventions.groupBy("work_order_id").agg(F.count(F.lit(1)).alias("k"))
    expected = (
        tables.work_orders.where(F.col("work_order_id").isNotNull())
        .select("work_order_id", "equipment_id")
        .join(equipment_rows, "equipment_id")
        .groupBy("work_order_id")
        .agg(F.sum("m").alias("pairs"))
        .join(work_rows, "work_order_id", "left")
        .select("work_order_id", (F.col("pairs") * F.greatest(F.coalesce("k", F.lit(0)), F.lit(1))).alias("expected"))
    )
    got = unified.where(F.col("work_order_id").isNotNull()).groupBy("work_order_id").agg(F.count(F.lit(1)).alias("rows"))
    diff = got.join(expected, "work_order_id", "full").where(~F.col("rows").eqNullSafe(F.col("expected")))
    assert diff.count() == 0


def test_repartitioned_input_gives_same_kpis(tables):
    shuffled = [t.repartition(7).orderBy(F.rand(1)) for t in tables]
    a = unify.build_unified(*tables, "2025-07-01")
    b = unify.build_unified(*shuffled, "2025-07-01")
    for fn in (kpi.on_time_rate, kpi.executive_summary, kpi.maintenance_mix, kpi.technician_performance):
        assert sorted(map(tuple, fn(a).collect())) == sorted(map(tuple, fn(b).collect()))


def test_unified_equals_plain_left_join(tables, unified):
    from atelier.operators.enrich import enrich_equipment, enrich_interventions, enrich_work_orders
    from atelier.schemas import UNIFIED_COLUMNS

    ew = unify.equipment_work_orders(enrich_equipment(tables.equipments, "2025-07-01"), enrich_work_orders(tables.work_orders))
    iv = enrich_interventions(tables.interventions).select("work_order_id", *UNIFIED_COLUMNS[17:])
    plain = ew.select(*UNIFIED_COLUMNS[:17]).join(iv, "work_order_id", "left").select(*UNIFIED_COLUMNS)
    assert plain.exceptAll(unified).count() == 0 and unified.exceptAll(plain).count() == 0
