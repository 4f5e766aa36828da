"""Derived columns for the three base tables.

Each function adds columns and keeps every row, repeats included. NULL inputs
fall into the last band or the default score, so a NULL installation date is
'Ancien' and a NULL total cost is 'Elevé'.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier import config
from atelier.functions import band, days_between, score


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def equipment_columns(as_of) -> dict[str, Column]:
    """age_years, age_category and criticality_score for an equipment row."""
    age = F.round(days_between(_date(as_of), "installation_date") / F.lit(config.DAYS_PER_YEAR), 1)
    return {
        "age_years": age,
        "age_category": band(age, config.AGE_BANDS, config.AGE_BAND_LAST),
        "criticality_score": score(
            "criticality", config.CRITICALITY_SCORES, config.CRITICALITY_DEFAULT_SCORE
        ),
    }


def enrich_equipment(equipments: DataFrame, as_of) -> DataFrame:
    """Add age in years (to one decimal), its band and the criticality score.

    Age runs from ``installation_date`` to ``as_of`` in days divided by 365.25;
    a future installation gives a negative age.
    """
    return equipments.withColumns(equipment_columns(as_of))


def work_order_columns() -> dict[str, Column]:
    delay = days_between("completion_date", "planned_date")
    return {
        "planned_duration_days": days_between("planned_date", "creation_date"),
        "actual_duration_days": days_between("completion_date", "creation_date"),
        "delay_days": delay,
        "is_delayed": F.coalesce(delay > 0, F.lit(False)),
        "priority_score": score("priority", config.PRIORITY_SCORES, config.PRIORITY_DEFAULT_SCORE),
        "hours_variance": F.col("actual_hours") - F.col("estimated_hours"),
    }


def enrich_work_orders(work_orders: DataFrame) -> DataFrame:
    """Add planned and actual durations, signed delay, late flag, priority score and hours gap.

    A missing date makes its difference NULL, and a NULL delay is not late.
    """
    return work_orders.withColumns(work_order_columns())


def intervention_columns() -> dict[str, Column]:
    total = F.col("parts_cost") + F.col("labor_cost")
    hours = F.col("duration_hours")
    return {
        "total_cost": total,
        "cost_category": band(total, config.COST_BANDS, config.COST_BAND_LAST),
        "duration_category": band(hours, config.DURATION_BANDS, config.DURATION_BAND_LAST),
        "has_parts": F.coalesce(F.col("parts_cost") > 0, F.lit(False)),
        "cost_per_hour": F.when(hours > 0, F.round(total / hours, 2)),
    }


def enrich_interventions(interventions: DataFrame) -> DataFrame:
    """Add total cost (NULL if a part is missing), cost and duration bands, parts flag, cost per hour."""
    return interventions.withColumns(intervention_columns())
