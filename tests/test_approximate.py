"""Approximate measures stay within their stated error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from atelier.plans import jobs

SETS = ["sf0.01", "odd"]


def _folder(data_dir, name):
    folder = os.path.join(data_dir, name)
    return folder if os.path.isdir(folder) else os.path.join(os.path.dirname(data_dir.rstrip("/")), name)


def _within(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("data_set", SETS)
def test_distinct_estimates(spark, data_dir, data_set):
    folder = _folder(data_dir, data_set)
    unified = jobs.unified_table(spark, folder)
    exact = {
        r.equipment_type: (r.wo, r.iv)
        for r in unified.groupBy("equipment_type")
        .agg(F.count_distinct("work_order_id").alias("wo"), F.count_distinct("intervention_id").alias("iv"))
        .collect()
    }
    for r in jobs.approx_distinct_by_equipment_type(spark, folder).collect():
        wo, iv = exact[r.equipment_type]
        assert _within(r.approx_work_orders, wo) and _within(r.approx_interventions, iv)
    orders = jobs.base(spark, folder).work_orders.where(F.col("creation_date").isNotNull())
    truth = {
        r.m: r.t
        for r in orders.groupBy(F.date_format("creation_date", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("assigned_technician").alias("t"))
        .collect()
    }
    for r in jobs.approx_distinct_technicians_by_month(spark, folder).collect():
        assert _within(r.approx_technicians, truth[r.month])


@pytest.mark.parametrize("data_set", SETS)
def test_percentile_rank_error(spark, data_dir, data_set):
    folder = _folder(data_dir, data_set)
    iv = jobs.base(spark, folder).interventions.where(F.col("duration_hours").isNotNull())
    values = {}
    for r in iv.select("intervention_type", "duration_hours").collect():
        values.setdefault(r.intervention_type, []).append(r.duration_hours)
    for r in jobs.approx_duration_percentiles(spark, folder).collect():
        xs = values[r.intervention_type]
        n = len(xs)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert min(xs) <= v <= max(xs)
            assert sum(x < v for x in xs) <= (p + 0.01) * n
            assert sum(x <= v for x in xs) >= (p - 0.01) * n
