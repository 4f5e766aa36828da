"""Cost forecasts: gaps count as months without cost, and the past decides the method."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from atelier.operators import forecast, state
from atelier.plans import jobs

FIRST = dt.date(2025, 4, 1)


def months(spark, costs: dict[str, list[float]]):
    def back(i: int) -> dt.date:
        year, month = divmod(2025 * 12 + 2 - i, 12)
        return dt.date(year, month + 1, 1)

    rows = [(kind, back(len(values) - 1 - i), float(v)) for kind, values in costs.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "equipment_type string, month date, cost double")


@pytest.mark.parametrize(
    ("costs", "expected"),
    [
        ([100] * 30, 100),
        # A new level: most views are of less than two years and follow it.
        ([10] * 20 + [90] * 12, (6 * 90 + 2 * 50) / 8),
        # Months far above the rest: medians pull the level down, as that was nearer to the truth.
        ([100, 100, 100, 100, 100, 4900] * 5, (900 + 900 + 900 + 1700 + 4 * 100) / 8),
        ([0, 0, 0, 0, 0, 0], 0),
        ([40], 40),
    ],
)
def test_level_follows_what_held_in_the_past(spark, costs, expected):
    rows = forecast.maintenance_cost_forecast(months(spark, {"Pump": costs}), FIRST).collect()
    assert [(r.equipment_type, r.month, r.predicted_cost) for r in rows] == [("Pump", f"2025-0{m}", pytest.approx(expected)) for m in (4, 5, 6)]


def test_no_costs(spark):
    assert forecast.maintenance_cost_forecast(months(spark, {"Pump": [1]}).where("false"), FIRST).collect() == []


def test_near_the_real_costs(spark, data_dir):
    """Over all types, errors stay near those of each type's mean over the last twelve months, or below."""
    folder = os.path.join(data_dir, "sf0.1")
    predicted = {(r.equipment_type, r.month): r.predicted_cost for r in jobs.maintenance_cost_forecast(spark, folder).collect()}
    t = jobs.base(spark, folder)
    costs = forecast.monthly_costs(
        state.dedupe_interventions(t.interventions), state.latest_versions(t.work_orders, "work_orders"), state.latest_versions(t.equipments, "equipments"), dt.date(2025, 7, 1)
    )
    actual = {(r.equipment_type, r.month.strftime("%Y-%m")): r.cost for r in costs.collect()}
    year = [f"{2024 + m // 12}-{m % 12 + 1:02d}" for m in range(3, 15)]
    error = sum(abs(actual[key] - cost) for key, cost in predicted.items())
    usual = sum(abs(actual[key] - sum(actual.get((key[0], m), 0) for m in year) / 12) for key in predicted)
    assert error <= 1.1 * usual
