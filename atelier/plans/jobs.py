"""Runnable jobs: each takes a SparkSession and a table store and returns a DataFrame.

A table store is a folder with ``equipments.parquet``, ``work_orders.parquet``,
``interventions.parquet`` and ``landing_files.parquet``. Report jobs return
lazy DataFrames; jobs whose purpose is to store something (current-state
tables, the unified table, KPI tables, models) write under a fresh folder in
the shared work folder and return what they stored.

The reporting period comes from :data:`atelier.config.DEFAULT_PERIOD`; the
operators in :mod:`atelier.operators` take it as an argument for other runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from atelier import config, schemas
from atelier.operators import (
    distribution,
    enrich,
    explore,
    forecast,
    inference,
    kpi,
    models,
    planning,
    quality,
    reliability,
    state,
    unify,
)
from atelier.plans import publish
from atelier.plans import unified as unified_plan
from atelier.session import materialize, tune, workspace
from atelier.sources import landing
from atelier.sources.tables import BaseTables, overwrite_table, read_base_tables, read_landing_table

AS_OF = config.DEFAULT_PERIOD.as_of


def base(spark: SparkSession, store: str) -> BaseTables:
    tune(spark)
    return read_base_tables(spark, store)


def base_dict(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    return dict(zip(schemas.ENTITIES, base(spark, store)))


def unified_table(spark: SparkSession, store: str) -> DataFrame:
    """The unified table of a store's base tables, as a lazy plan."""
    t = base(spark, store)
    return unify.build_unified(t.equipments, t.work_orders, t.interventions, AS_OF)


def _order_state(spark: SparkSession, store: str) -> DataFrame:
    return state.latest_versions(base(spark, store).work_orders, schemas.WORK_ORDERS)


def _equipment_state(spark: SparkSession, store: str) -> DataFrame:
    return state.latest_versions(base(spark, store).equipments, schemas.EQUIPMENTS)


def _deduped_interventions(spark: SparkSession, store: str) -> DataFrame:
    return state.dedupe_interventions(base(spark, store).interventions)


# ------------------------------------------------------------ exploration


def preview_rows(spark: SparkSession, store: str) -> DataFrame:
    """Five work-order rows, projected to the fields a planner looks at first."""
    cols = ["work_order_id", "equipment_id", "work_order_type", "status", "priority", "creation_date"]
    return explore.preview_rows(base(spark, store).work_orders, cols, 5, order_by=["work_order_id"])


def table_shape(spark: SparkSession, store: str) -> DataFrame:
    return explore.table_shape(base_dict(spark, store))


def ingest_row_counts(spark: SparkSession, store: str) -> DataFrame:
    return explore.row_counts(base_dict(spark, store))


def equipment_by_type(spark: SparkSession, store: str) -> DataFrame:
    return explore.frequency(base(spark, store).equipments, "equipment_type")


def equipment_by_location(spark: SparkSession, store: str) -> DataFrame:
    return explore.frequency(base(spark, store).equipments, "location")


def location_summary(spark: SparkSession, store: str) -> DataFrame:
    return explore.location_summary(base(spark, store).equipments)


def equipment_by_criticality(spark: SparkSession, store: str) -> DataFrame:
    return explore.frequency(base(spark, store).equipments, "criticality")


def equipment_by_status(spark: SparkSession, store: str) -> DataFrame:
    return explore.frequency(base(spark, store).equipments, "status")


def criticality_by_status(spark: SparkSession, store: str) -> DataFrame:
    return explore.criticality_by_status(base(spark, store).equipments)


def work_orders_by_type(spark: SparkSession, store: str) -> DataFrame:
    return explore.frequency(base(spark, store).work_orders, "work_order_type")


def work_orders_by_status(spark: SparkSession, store: str) -> DataFrame:
    return explore.frequency(base(spark, store).work_orders, "status")


def work_order_calendar(spark: SparkSession, store: str) -> DataFrame:
    return explore.work_order_calendar(base(spark, store).work_orders)


def monthly_work_orders(spark: SparkSession, store: str) -> DataFrame:
    return explore.monthly_work_orders(base(spark, store).work_orders)


def busiest_month(spark: SparkSession, store: str) -> DataFrame:
    return explore.busiest_month(base(spark, store).work_orders)


def interventions_by_type(spark: SparkSession, store: str) -> DataFrame:
    return explore.frequency(base(spark, store).interventions, "intervention_type")


def duration_stats(spark: SparkSession, store: str) -> DataFrame:
    return explore.duration_stats(base(spark, store).interventions)


def cost_component_stats(spark: SparkSession, store: str) -> DataFrame:
    return explore.cost_component_stats(base(spark, store).interventions)


def costliest_interventions(spark: SparkSession, store: str) -> DataFrame:
    return explore.costliest_interventions(base(spark, store).interventions, 10)


def mean_cost_by_intervention_type(spark: SparkSession, store: str) -> DataFrame:
    return explore.mean_cost_by_intervention_type(base(spark, store).interventions)


def null_profile(spark: SparkSession, store: str) -> DataFrame:
    return explore.null_profile(base_dict(spark, store))


def delay_stats(spark: SparkSession, store: str) -> DataFrame:
    return explore.delay_stats(base(spark, store).work_orders)


def cost_per_hour_stats(spark: SparkSession, store: str) -> DataFrame:
    return explore.cost_per_hour_stats(base(spark, store).interventions)


# ---------------------------------------------------------- enrichment


def enrich_equipment(spark: SparkSession, store: str) -> DataFrame:
    return enrich.enrich_equipment(base(spark, store).equipments, AS_OF).select(
        "equipment_id", "installation_date", "criticality", "age_years", "age_category", "criticality_score"
    )


def enrich_work_orders(spark: SparkSession, store: str) -> DataFrame:
    return enrich.enrich_work_orders(base(spark, store).work_orders).select(
        "work_order_id",
        "planned_duration_days",
        "actual_duration_days",
        "delay_days",
        "is_delayed",
        "priority_score",
        "hours_variance",
    )


def enrich_interventions(spark: SparkSession, store: str) -> DataFrame:
    return enrich.enrich_interventions(base(spark, store).interventions).select(
        "intervention_id", "total_cost", "cost_category", "duration_category", "has_parts", "cost_per_hour"
    )


def equipment_work_orders(spark: SparkSession, store: str) -> DataFrame:
    t = base(spark, store)
    return unify.equipment_work_orders(
        enrich.enrich_equipment(t.equipments, AS_OF), enrich.enrich_work_orders(t.work_orders)
    )


def build_maintenance_unified(spark: SparkSession, store: str) -> DataFrame:
    """Rebuild and store the unified table under a new work folder; returns the stored table."""
    out = workspace(spark, "unified")
    return unified_plan.store_unified(spark, base(spark, store), out, AS_OF)


def build_clean_unified(spark: SparkSession, store: str) -> DataFrame:
    """Store cleaned base tables and the unified table made from them under a new work folder; returns the latter."""
    return unified_plan.store_clean_unified(spark, base(spark, store), workspace(spark, "clean"), AS_OF)


def merge_unified_incremental(spark: SparkSession, store: str) -> DataFrame:
    """Build from rows loaded before 2025-01-01, then merge the later rows as one increment."""
    out = workspace(spark, "unified-incremental")
    return unified_plan.incremental_unified(spark, base(spark, store), out, "2025-01-01 00:00:00", AS_OF)


# ------------------------------------------------------------------ KPIs


def _kpi(fn):
    def job(spark: SparkSession, store: str) -> DataFrame:
        return fn(unified_table(spark, store))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


on_time_rate = _kpi(kpi.on_time_rate)
on_time_by_priority = _kpi(kpi.on_time_by_priority)
on_time_rate_by_work_order = _kpi(kpi.on_time_rate_by_work_order)
mttr = _kpi(kpi.mttr)
mttr_by_equipment_type = _kpi(kpi.mttr_by_equipment_type)
mttr_by_intervention_type = _kpi(kpi.mttr_by_intervention_type)
maintenance_cost = _kpi(kpi.maintenance_cost)
cost_by_equipment_type = _kpi(kpi.cost_by_equipment_type)
cost_by_criticality = _kpi(kpi.cost_by_criticality)
cost_by_age_category = _kpi(kpi.cost_by_age_category)
criticality_cost_pivot = _kpi(kpi.criticality_cost_pivot)
cost_rollup_location_type = _kpi(kpi.cost_rollup_location_type)
cost_pareto_equipment = _kpi(kpi.cost_pareto_equipment)
top_interventions_per_equipment_type = _kpi(kpi.top_interventions_per_equipment_type)
technician_performance = _kpi(kpi.technician_performance)
technician_efficiency = _kpi(kpi.technician_efficiency)
technician_monthly_workload = _kpi(kpi.technician_monthly_workload)
maintenance_mix = _kpi(kpi.maintenance_mix)
preventive_ratio = _kpi(kpi.preventive_ratio)
top_preventive_ratio = _kpi(kpi.top_preventive_ratio)
executive_summary = _kpi(kpi.executive_summary)
monthly_kpi_trend = _kpi(kpi.monthly_kpi_trend)
approx_distinct_by_equipment_type = _kpi(kpi.approx_distinct_by_equipment_type)


def summary_shares(spark: SparkSession, store: str) -> DataFrame:
    return kpi.summary_shares(kpi.executive_summary(unified_table(spark, store)))


def publish_kpi_tables(spark: SparkSession, store: str) -> DataFrame:
    """Store the unified table, then publish the fifteen KPI tables from the stored table."""
    out = workspace(spark, "kpi-tables")
    unified_plan.store_unified(spark, base(spark, store), out, AS_OF)
    return publish.publish_from_store(spark, out)


# --------------------------------------------------------------- quality


def duplicate_key_report(spark: SparkSession, store: str) -> DataFrame:
    return quality.duplicate_key_report(base_dict(spark, store))


def referential_integrity_report(spark: SparkSession, store: str) -> DataFrame:
    t = base(spark, store)
    return quality.referential_integrity_report(t.equipments, t.work_orders, t.interventions)


def quarantine_invalid_rows(spark: SparkSession, store: str) -> DataFrame:
    """Write the quarantine table and the clean tables; return the quarantine table."""
    out = workspace(spark, "quarantine")
    tables = base_dict(spark, store)
    for name, df in tables.items():
        overwrite_table(quality.clean_rows(df, name), out, f"{name}_clean")
    path = overwrite_table(quality.quarantine_invalid_rows(tables), out, "quarantine")
    return spark.read.parquet(path)


def rescued_data_report(spark: SparkSession, store: str) -> DataFrame:
    return quality.rescued_data_report(base_dict(spark, store))


def data_freshness(spark: SparkSession, store: str) -> DataFrame:
    return quality.data_freshness(base_dict(spark, store))


def late_arrival_report(spark: SparkSession, store: str) -> DataFrame:
    return quality.late_arrival_report(base(spark, store).interventions)


# ---------------------------------------------------------- current state


def merge_current_state(
    spark: SparkSession, rows: DataFrame, entity: str, out: str, previous: str | None = None, since: str | None = None
) -> DataFrame:
    """Merge base rows into the current-state table at ``previous`` and store the new version at ``out``.

    Without ``previous`` the table is built from all rows. ``since`` leaves out
    rows loaded before that time, which ``previous`` holds already; merging rows
    a second time changes nothing.
    """
    if since:
        rows = rows.where(F.col(schemas.INGESTED_AT) >= F.lit(since).cast("timestamp_ntz"))
    merged = state.merge_latest(spark.read.parquet(previous) if previous else None, rows, entity)
    merged.write.parquet(out)
    return spark.read.parquet(out)


def latest_equipment_state(
    spark: SparkSession, store: str, out: str | None = None, previous: str | None = None, since: str | None = None
) -> DataFrame:
    """Merge the equipment rows into a current-state table and return its published columns."""
    out = out or workspace(spark, "equipment-state")
    merged = merge_current_state(spark, base(spark, store).equipments, schemas.EQUIPMENTS, out, previous, since)
    return state.current_state_view(merged, schemas.EQUIPMENTS)


def latest_work_order_state(
    spark: SparkSession, store: str, out: str | None = None, previous: str | None = None, since: str | None = None
) -> DataFrame:
    """Merge the work-order rows into a current-state table and return its published columns."""
    out = out or workspace(spark, "work-order-state")
    merged = merge_current_state(spark, base(spark, store).work_orders, schemas.WORK_ORDERS, out, previous, since)
    return state.current_state_view(merged, schemas.WORK_ORDERS)


def dedupe_interventions(spark: SparkSession, store: str) -> DataFrame:
    """Write the deduplicated interventions table and return it."""
    out = workspace(spark, "interventions-dedup")
    path = overwrite_table(_deduped_interventions(spark, store), out, "interventions_dedup")
    return spark.read.parquet(path)


def equipment_status_history(
    spark: SparkSession, store: str, out: str | None = None, previous: str | None = None, since: str | None = None
) -> DataFrame:
    """Store the status periods of each equipment at ``out`` and return them.

    With ``previous``, the history of all rows loaded before ``since``, only the
    rows loaded from then on are merged into it.
    """
    if bool(previous) != bool(since):
        raise ValueError("previous and since go together")
    out = out or workspace(spark, "status-history")
    rows = base(spark, store).equipments
    if previous:
        start = F.lit(since).cast("timestamp_ntz")
        current = state.latest_versions(rows.where(F.col(schemas.INGESTED_AT) < start), schemas.EQUIPMENTS)
        new = rows.where(F.col(schemas.INGESTED_AT) >= start)
        history = state.merge_status_history(spark.read.parquet(previous), current, new)
    else:
        history = state.equipment_status_history(rows)
    history.write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ reliability


def mtbf_by_equipment(spark: SparkSession, store: str) -> DataFrame:
    return reliability.mtbf_by_equipment(_order_state(spark, store))


def repeat_corrective_orders(spark: SparkSession, store: str) -> DataFrame:
    return reliability.repeat_corrective_orders(_order_state(spark, store))


def corrective_failure_sessions(spark: SparkSession, store: str) -> DataFrame:
    return reliability.corrective_failure_sessions(
        _deduped_interventions(spark, store), _order_state(spark, store)
    )


def equipment_availability(spark: SparkSession, store: str) -> DataFrame:
    period = config.DEFAULT_PERIOD
    equipment_codes = base(spark, store).equipments.where(F.col("equipment_id").isNotNull()).select("equipment_id").distinct()
    return reliability.equipment_availability(
        equipment_codes,
        _order_state(spark, store),
        _deduped_interventions(spark, store),
        period.start,
        period.end,
    )


def open_order_backlog(spark: SparkSession, store: str) -> DataFrame:
    return reliability.open_order_backlog(_order_state(spark, store), AS_OF)


def hours_estimate_accuracy(spark: SparkSession, store: str) -> DataFrame:
    return reliability.hours_estimate_accuracy(_order_state(spark, store))


def parts_labor_share(spark: SparkSession, store: str) -> DataFrame:
    return reliability.parts_labor_share(_deduped_interventions(spark, store))


# ---------------------------------------------------------- distributions


def exact_duration_percentiles(spark: SparkSession, store: str) -> DataFrame:
    return distribution.exact_duration_percentiles(_deduped_interventions(spark, store))


def approx_duration_percentiles(spark: SparkSession, store: str) -> DataFrame:
    return distribution.approx_duration_percentiles(base(spark, store).interventions)


def cost_outliers_by_type(spark: SparkSession, store: str) -> DataFrame:
    return distribution.cost_outliers_by_type(_deduped_interventions(spark, store))


def approx_distinct_technicians_by_month(spark: SparkSession, store: str) -> DataFrame:
    return distribution.approx_distinct_technicians_by_month(base(spark, store).work_orders)


# ---------------------------------------------------------- landing files


def _landing(spark: SparkSession, store: str) -> DataFrame:
    tune(spark)
    return read_landing_table(spark, store)


def stage_landing_manifest(spark: SparkSession, store: str) -> DataFrame:
    return landing.stage_landing_manifest(_landing(spark, store))


def route_landing_files(spark: SparkSession, store: str) -> DataFrame:
    return landing.route_landing_files(_landing(spark, store))


def validate_landing_headers(spark: SparkSession, store: str) -> DataFrame:
    return landing.validate_landing_headers(_landing(spark, store))


def infer_csv_schema(spark: SparkSession, store: str, folder: str | None = None) -> DataFrame:
    """Each entity's columns, as kept in ``folder`` or else inferred from its landing files and kept there."""
    out = folder or workspace(spark, "schemas")
    return inference.inferred_schema_table(spark, inference.infer_and_keep(spark, _landing(spark, store), out))



# ----------------------------------------------------------------- models


def failure_risk_model(spark: SparkSession, store: str) -> DataFrame:
    """Train the corrective-risk model, store it and the scores; return the scores."""
    out = workspace(spark, "failure-risk")
    result = models.failure_risk(
        _equipment_state(spark, store), _order_state(spark, store), _deduped_interventions(spark, store)
    )
    result.model.write().overwrite().save(f"{out}/model")
    path = overwrite_table(result.scores, out, "equipment_risk_scores")
    return spark.read.parquet(path)


def repair_duration_model(spark: SparkSession, store: str) -> DataFrame:
    """Choose and train the duration model, store it and the test predictions; return the predictions."""
    out = workspace(spark, "repair-duration")
    windows = config.DEFAULT_MODEL_WINDOWS
    rows = models.duration_rows(
        _deduped_interventions(spark, store), _order_state(spark, store), _equipment_state(spark, store)
    )
    result = models.repair_duration(materialize(rows, "duration-rows"), windows.score_until, windows.train_until)
    if isinstance(result.model, DataFrame):
        result.model.write.parquet(f"{out}/model")
    else:
        result.model.write().overwrite().save(f"{out}/model")
    path = overwrite_table(result.predictions, out, "duration_predictions")
    return spark.read.parquet(path)


def equipment_maintenance_clusters(spark: SparkSession, store: str) -> DataFrame:
    """Cluster equipment into maintenance profiles; store the model and return the assignments."""
    out = workspace(spark, "maintenance-clusters")
    profile = models.maintenance_profile(
        _equipment_state(spark, store), _order_state(spark, store), _deduped_interventions(spark, store)
    )
    model, assigned = models.maintenance_clusters(profile)
    model.write().overwrite().save(f"{out}/model")
    path = overwrite_table(assigned, out, "equipment_profiles")
    return spark.read.parquet(path)


# ----------------------------------------------------------- more reports


def work_order_cycle_time(spark: SparkSession, store: str) -> DataFrame:
    return reliability.work_order_cycle_time(_order_state(spark, store))


def technician_open_backlog(spark: SparkSession, store: str) -> DataFrame:
    return reliability.technician_open_backlog(_order_state(spark, store), AS_OF)


def first_time_fix_rate(spark: SparkSession, store: str) -> DataFrame:
    return reliability.first_time_fix_rate(_order_state(spark, store), _equipment_state(spark, store))


equipment_type_cost_trend = _kpi(kpi.equipment_type_cost_trend)


# --------------------------------------------------------------- planning


def open_order_schedule(spark: SparkSession, store: str) -> DataFrame:
    return planning.open_order_schedule(_order_state(spark, store), AS_OF)


def preventive_effect_on_failures(spark: SparkSession, store: str) -> DataFrame:
    """Services from 2023-01-31 to 2025-05-31, so that 30 days on either side are recorded."""
    first, last = dt.date(2023, 1, 31), dt.date(2025, 5, 31)
    return planning.preventive_effect_on_failures(_order_state(spark, store), _equipment_state(spark, store), first, last)


def preventive_due_list(spark: SparkSession, store: str) -> DataFrame:
    return planning.preventive_due_list(_order_state(spark, store), AS_OF)


def work_order_scorecard(spark: SparkSession, store: str) -> DataFrame:
    return planning.work_order_scorecard(_order_state(spark, store), _equipment_state(spark, store))


def technician_utilisation(spark: SparkSession, store: str) -> DataFrame:
    return planning.technician_utilisation(_deduped_interventions(spark, store), _order_state(spark, store))


def parts_cost_by_manufacturer(spark: SparkSession, store: str) -> DataFrame:
    return planning.parts_cost_by_manufacturer(_deduped_interventions(spark, store), _order_state(spark, store), _equipment_state(spark, store))


def technician_double_bookings(spark: SparkSession, store: str) -> DataFrame:
    return planning.technician_double_bookings(_deduped_interventions(spark, store), _order_state(spark, store))


def late_order_drivers(spark: SparkSession, store: str) -> DataFrame:
    return planning.late_order_drivers(_order_state(spark, store), _equipment_state(spark, store))


def failure_free_survival(spark: SparkSession, store: str) -> DataFrame:
    return reliability.failure_free_survival(_order_state(spark, store), _equipment_state(spark, store), AS_OF)


def maintenance_cost_forecast(spark: SparkSession, store: str) -> DataFrame:
    """The second quarter of 2025, from what is known before it."""
    first = dt.date(2025, 4, 1)
    costs = forecast.monthly_costs(_deduped_interventions(spark, store), _order_state(spark, store), _equipment_state(spark, store), first)
    return forecast.maintenance_cost_forecast(materialize(costs, "monthly-costs"), first)
