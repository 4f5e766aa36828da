"""Current-state tables, deduplication and status history.

A base table receives every delivered line: status changes re-sent in later
files, whole files re-delivered, lines repeated. These operators reduce it to
one row per code.

The latest version of a code is the row with the greatest
(_ingested_at, _source_file, data columns in table order), NULL lowest. That
is the maximum of a struct, which Spark aggregates partially in every map
task: a code delivered millions of times shuffles one row per task, not one
row per delivery, and the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas
from atelier.operators.ranking import run_starts

LAST_SOURCE_FILE = "last_source_file"


def _version_struct(entity: str, time_col: str = schemas.INGESTED_AT, file_col: str = schemas.SOURCE_FILE):
    return F.struct(
        F.col(time_col).alias("_t"),
        F.col(file_col).alias("_f"),
        *[F.col(c) for c in schemas.data_columns(entity)],
    )


def _pick(df: DataFrame, entity: str, latest: bool, time_col: str, file_col: str) -> DataFrame:
    key = schemas.KEY_COLUMN[entity]
    agg = F.max if latest else F.min
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(agg(_version_struct(entity, time_col, file_col)).alias("_v"))
    )
    return picked.select(
        *[F.col(f"_v.{c}").alias(c) for c in schemas.data_columns(entity)],
        F.col("_v._t").alias("_t"),
        F.col("_v._f").alias("_f"),
    )


def latest_versions(df: DataFrame, entity: str) -> DataFrame:
    """One row per non-NULL code: its data columns, ``last_updated_at`` and ``last_source_file``."""
    return _pick(df, entity, True, schemas.INGESTED_AT, schemas.SOURCE_FILE).withColumnsRenamed(
        {"_t": "last_updated_at", "_f": LAST_SOURCE_FILE}
    )


def first_versions(df: DataFrame, entity: str) -> DataFrame:
    """One row per non-NULL code: the first delivery (smallest version), with ``first_ingested_at``."""
    return _pick(df, entity, False, schemas.INGESTED_AT, schemas.SOURCE_FILE).withColumnsRenamed(
        {"_t": "first_ingested_at", "_f": "first_source_file"}
    )


def merge_latest(state: DataFrame | None, new_rows: DataFrame, entity: str) -> DataFrame:
    """Upsert base rows into a current-state table (as produced by :func:`latest_versions`).

    Reapplying rows already merged changes nothing, and applying files in
    any split, in load order, gives the same table as one merge.
    """
    incoming = new_rows.select(
        *schemas.data_columns(entity),
        F.col(schemas.INGESTED_AT).alias("last_updated_at"),
        F.col(schemas.SOURCE_FILE).alias(LAST_SOURCE_FILE),
    )
    rows = incoming if state is None else state.select(*incoming.columns).unionByName(incoming)
    return _pick(rows, entity, True, "last_updated_at", LAST_SOURCE_FILE).withColumnsRenamed(
        {"_t": "last_updated_at", "_f": LAST_SOURCE_FILE}
    )


def current_state_view(state: DataFrame, entity: str) -> DataFrame:
    """The published columns of a current-state table: data columns and ``last_updated_at``."""
    return state.select(*schemas.data_columns(entity), "last_updated_at")


def dedupe_interventions(interventions: DataFrame) -> DataFrame:
    """One row per intervention code, its latest delivery, with ``last_ingested_at``."""
    return latest_versions(interventions, schemas.INTERVENTIONS).select(
        *schemas.data_columns(schemas.INTERVENTIONS),
        F.col("last_updated_at").alias("last_ingested_at"),
    )


def _status_runs(rows: DataFrame) -> DataFrame:
    """Periods of equal consecutive status per equipment, from ordered version rows.

    ``rows`` has equipment_id, status, _t (time), _f (file) and the data
    columns. A range-partitioned scan stitched at partition edges finds where
    periods open (see :func:`atelier.operators.ranking.run_starts`), so an
    equipment with a third of all deliveries is not gathered into one task.
    """
    order = ["_t", "_f"] + schemas.data_columns(schemas.EQUIPMENTS)
    starts = run_starts(rows.where(F.col("equipment_id").isNotNull()), "equipment_id", order, "status", "_t")
    return starts.select(
        "equipment_id",
        "status",
        F.col("_t").alias("valid_from"),
        F.col("_next_time").alias("valid_to"),
        F.col("_next_time").isNull().alias("is_current"),
    )


def equipment_status_history(equipments: DataFrame) -> DataFrame:
    """Validity intervals of each equipment's operating status, one row per status period.

    Exact repeated lines are removed first; consecutive deliveries with the
    same status (NULL equal to NULL) extend one period.
    """
    cols = schemas.data_columns(schemas.EQUIPMENTS)
    rows = (
        equipments.where(F.col("equipment_id").isNotNull())
        .select(*cols, F.col(schemas.INGESTED_AT).alias("_t"), F.col(schemas.SOURCE_FILE).alias("_f"))
        .distinct()
    )
    return _status_runs(rows)


def merge_status_history(history: DataFrame, open_versions: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new equipment deliveries into a status-history table.

    ``history`` is the stored history, ``open_versions`` the current-state
    table (the latest version of each equipment, which seeds its open period),
    and ``new_rows`` the newly loaded base rows. Closed periods of untouched
    equipment are kept as they are; for touched equipment the open period is
    re-derived from its latest known version plus the new rows, and closed
    there if the status changed.
    """
    cols = schemas.data_columns(schemas.EQUIPMENTS)
    touched = new_rows.select("equipment_id").where(F.col("equipment_id").isNotNull()).distinct()
    fresh = new_rows.where(F.col("equipment_id").isNotNull()).select(
        *cols, F.col(schemas.INGESTED_AT).alias("_t"), F.col(schemas.SOURCE_FILE).alias("_f")
    )
    open_rows = history.where(F.col("is_current")).select("equipment_id", F.col("valid_from"))
    seeds = (
        open_versions.join(touched, "equipment_id", "left_semi")
        .join(open_rows, "equipment_id", "inner")
        .select(*cols, F.col("valid_from").alias("_t"), F.lit("").alias("_f"))
    )
    rerun = _status_runs(seeds.unionByName(fresh).distinct())
    kept = history.join(touched, "equipment_id", "left_anti")
    closed_touched = history.join(touched, "equipment_id", "left_semi").where(~F.col("is_current"))
    return kept.unionByName(closed_touched).unionByName(rerun)
