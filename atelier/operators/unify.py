"""The two joins that build the unified maintenance table.

``equipment_work_orders`` pairs enriched equipment with enriched work orders
(inner join on the equipment code). ``maintenance_unified`` pairs each kept
order with its enriched interventions, keeping an order without any once.

Skew: one standing work order may own a third of all interventions, and one
equipment a third of all orders. A left outer sort-merge join cannot split a
hot key on its non-preserved side, so the unified table is built as

    (orders ⋈ interventions)  ∪  (orders ▷ distinct intervention order codes)

The inner join lets adaptive execution split a hot key on either side, and
the anti join meets the intervention side only after a distinct, which map-side
aggregation collapses before the shuffle. Both branches shuffle the order side
by work_order_id, and Spark reuses that exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.operators.enrich import enrich_equipment, enrich_interventions, enrich_work_orders
from atelier.schemas import UNIFIED_COLUMNS

EQUIPMENT_SIDE = (
    "equipment_id",
    "equipment_name",
    "equipment_type",
    "location",
    "manufacturer",
    "criticality",
    "age_years",
    "criticality_score",
    "age_category",
)

WORK_ORDER_SIDE = (
    "equipment_id",
    "work_order_id",
    "work_order_type",
    "status",
    "priority",
    "creation_date",
    "completion_date",
    "assigned_technician",
    "delay_days",
    "is_delayed",
    "hours_variance",
)

EQUIPMENT_WORK_ORDER_COLUMNS = UNIFIED_COLUMNS[:17] + ("age_category", "hours_variance")

INTERVENTION_SIDE = {
    "intervention_id": T.StringType(),
    "intervention_type": T.StringType(),
    "duration_hours": T.DoubleType(),
    "total_cost": T.DoubleType(),
    "cost_category": T.StringType(),
    "has_parts": T.BooleanType(),
}


def equipment_work_orders(equipment_enriched: DataFrame, work_orders_enriched: DataFrame) -> DataFrame:
    """Inner equi-join on equipment_id; repeats on either side multiply.

    Each side is projected first, so ``status`` is the order's status and no
    name is ambiguous. Equipment without orders and orders on unknown (or
    NULL) equipment are dropped.
    """
    eq = equipment_enriched.select(*EQUIPMENT_SIDE)
    wo = work_orders_enriched.select(*WORK_ORDER_SIDE)
    return eq.join(wo, "equipment_id", "inner").select(*EQUIPMENT_WORK_ORDER_COLUMNS)


def maintenance_unified(equipment_orders: DataFrame, interventions_enriched: DataFrame) -> DataFrame:
    """One row per (kept order row, matching intervention row), plus one row per kept order with none.

    Interventions are enriched before pairing, so an order without any keeps
    NULL bands. Interventions on unknown or NULL orders are dropped.
    """
    orders = equipment_orders.select(*UNIFIED_COLUMNS[:17])
    work = interventions_enriched.select("work_order_id", *INTERVENTION_SIDE).where(
        F.col("work_order_id").isNotNull()
    )
    matched = orders.join(work, "work_order_id", "inner")
    worked_orders = work.select("work_order_id").distinct()
    idle = orders.join(worked_orders, "work_order_id", "left_anti").withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in INTERVENTION_SIDE.items()}
    )
    return matched.select(*UNIFIED_COLUMNS).unionByName(idle.select(*UNIFIED_COLUMNS))


def build_unified(equipments: DataFrame, work_orders: DataFrame, interventions: DataFrame, as_of) -> DataFrame:
    """Enrich the three base tables and join them into the unified table (lazy)."""
    ew = equipment_work_orders(enrich_equipment(equipments, as_of), enrich_work_orders(work_orders))
    return maintenance_unified(ew, enrich_interventions(interventions))
