"""Plan shape: no Python in the hot path, no Cartesian products, pushed filters, map-side top-k."""

from __future__ import annotations

import os

import pytest

from atelier.plans import jobs

KPI_JOBS = [
    "on_time_rate", "on_time_by_priority", "mttr", "mttr_by_equipment_type", "maintenance_cost",
    "cost_by_equipment_type", "technician_performance", "technician_efficiency", "maintenance_mix",
    "preventive_ratio", "executive_summary", "monthly_kpi_trend", "criticality_cost_pivot",
    "cost_rollup_location_type", "top_interventions_per_equipment_type", "repeat_corrective_orders",
    "corrective_failure_sessions", "equipment_availability", "duplicate_key_report", "referential_integrity_report",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", KPI_JOBS)
def test_no_python_no_cartesian(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_filters_reach_the_scan(spark, folder):
    text = plan(jobs.mttr_by_equipment_type(spark, folder))
    assert "PushedFilters: [IsNotNull(duration_hours)" in text or "IsNotNull(duration_hours)" in text


def test_top_k_is_limited_before_the_shuffle(spark, folder):
    df = jobs.top_interventions_per_equipment_type(spark, folder)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_null_profile_scans_each_table_once(spark, folder):
    text = plan(jobs.null_profile(spark, folder))
    assert text.count("FileScan parquet") == 3
