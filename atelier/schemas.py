"""Schemas of the three base tables and of the unified maintenance table."""

from __future__ import annotations

from pyspark.sql import types as T

EQUIPMENTS = "equipments"
WORK_ORDERS = "work_orders"
INTERVENTIONS = "interventions"
ENTITIES = (EQUIPMENTS, WORK_ORDERS, INTERVENTIONS)

# Load metadata added to every base-table row.
RESCUED = "_rescued_data"
SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
LINE_NUMBER = "_line_number"
META_COLUMNS = (RESCUED, SOURCE_FILE, INGESTED_AT)

EQUIPMENT_FIELDS = (
    ("equipment_id", T.StringType()),
    ("equipment_name", T.StringType()),
    ("equipment_type", T.StringType()),
    ("location", T.StringType()),
    ("manufacturer", T.StringType()),
    ("model", T.StringType()),
    ("serial_number", T.StringType()),
    ("installation_date", T.DateType()),
    ("criticality", T.StringType()),
    ("status", T.StringType()),
)

WORK_ORDER_FIELDS = (
    ("work_order_id", T.StringType()),
    ("equipment_id", T.StringType()),
    ("work_order_type", T.StringType()),
    ("status", T.StringType()),
    ("priority", T.StringType()),
    ("creation_date", T.DateType()),
    ("planned_date", T.DateType()),
    ("completion_date", T.DateType()),
    ("assigned_technician", T.StringType()),
    ("estimated_hours", T.DoubleType()),
    ("actual_hours", T.DoubleType()),
)

INTERVENTION_FIELDS = (
    ("intervention_id", T.StringType()),
    ("work_order_id", T.StringType()),
    ("intervention_type", T.StringType()),
    ("started_at", T.TimestampNTZType()),
    ("duration_hours", T.DoubleType()),
    ("parts_cost", T.DoubleType()),
    ("labor_cost", T.DoubleType()),
)

META_FIELDS = (
    (RESCUED, T.StringType()),
    (SOURCE_FILE, T.StringType()),
    (INGESTED_AT, T.TimestampNTZType()),
)

DATA_FIELDS = {
    EQUIPMENTS: EQUIPMENT_FIELDS,
    WORK_ORDERS: WORK_ORDER_FIELDS,
    INTERVENTIONS: INTERVENTION_FIELDS,
}

KEY_COLUMN = {
    EQUIPMENTS: "equipment_id",
    WORK_ORDERS: "work_order_id",
    INTERVENTIONS: "intervention_id",
}


def data_columns(entity: str) -> list[str]:
    """The entity's data columns in table order, without load metadata."""
    return [name for name, _ in DATA_FIELDS[entity]]


def struct_type(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def base_schema(entity: str) -> T.StructType:
    """Data columns followed by the three load-metadata columns."""
    return struct_type(DATA_FIELDS[entity] + META_FIELDS)


# The unified maintenance table: one row per intervention of a kept order,
# plus one row per kept order without any intervention.
UNIFIED_COLUMNS = (
    "equipment_id",
    "equipment_name",
    "equipment_type",
    "location",
    "manufacturer",
    "criticality",
    "age_years",
    "criticality_score",
    "work_order_id",
    "work_order_type",
    "status",
    "priority",
    "creation_date",
    "completion_date",
    "assigned_technician",
    "delay_days",
    "is_delayed",
    "intervention_id",
    "intervention_type",
    "duration_hours",
    "total_cost",
    "cost_category",
    "has_parts",
)

# Landing-folder file listing.
LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("modified_at", T.TimestampNTZType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
