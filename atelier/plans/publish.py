"""Publishing KPI tables and the end-to-end refresh.

``publish_kpis`` computes the fifteen report KPIs from the stored unified
table and overwrites one table per KPI. Each KPI reads only the columns it
needs from the stored table, two are cut from KPI tables just written, and a
failing KPI does not stop the others. ``run_refresh`` chains ingestion, the
unified rebuild and publishing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from atelier.operators import kpi
from atelier.plans import ingest
from atelier.plans.unified import UNIFIED_TABLE, store_unified
from atelier.sources.tables import overwrite_table, read_base_tables, read_table

# The KPIs computed from the unified table, by table name.
KPIS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "on_time_rate": kpi.on_time_rate,
    "on_time_by_priority": kpi.on_time_by_priority,
    "mttr": kpi.mttr,
    "mttr_by_equipment_type": kpi.mttr_by_equipment_type,
    "mttr_by_intervention_type": kpi.mttr_by_intervention_type,
    "maintenance_cost": kpi.maintenance_cost,
    "cost_by_equipment_type": kpi.cost_by_equipment_type,
    "cost_by_criticality": kpi.cost_by_criticality,
    "technician_performance": kpi.technician_performance,
    "technician_efficiency": kpi.technician_efficiency,
    "maintenance_mix": kpi.maintenance_mix,
    "preventive_ratio": kpi.preventive_ratio,
    "executive_summary": kpi.executive_summary,
}

# The KPIs cut from another KPI's table: table name to (that table, function).
DERIVED: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "top_preventive_ratio": ("preventive_ratio", kpi.highest_ratios),
    "summary_shares": ("executive_summary", kpi.summary_shares),
}

PUBLISH_SCHEMA = T.StructType(
    [T.StructField("kpi_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def publish_kpis(
    spark: SparkSession, unified: DataFrame, store: str, parallelism: int = 4
) -> tuple[DataFrame, dict]:
    """Write every KPI table; returns (kpi_name, row_count) rows and the errors by KPI.

    The KPI jobs are independent and small, so up to ``parallelism`` of them
    are submitted at once and Spark's scheduler interleaves their tasks. A KPI
    that fails is reported with a NULL row count and its error, as is one cut
    from its table; the tables already written stay in place.
    """
    counts: dict[str, int | None] = {}
    errors: dict[str, Exception] = {}

    def write(name: str, compute: Callable[[], DataFrame]) -> None:
        counts[name] = None
        try:
            overwrite_table(compute(), store, name)
            counts[name] = read_table(spark, store, name).count()
        except Exception as exc:
            errors[name] = exc

    def cut(name: str) -> DataFrame:
        source, compute = DERIVED[name]
        if source in errors:
            raise RuntimeError(f"{source} was not written") from errors[source]
        return compute(read_table(spark, store, source))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda name: write(name, lambda: KPIS[name](unified)), KPIS))
        list(pool.map(lambda name: write(name, lambda: cut(name)), DERIVED))
    return spark.createDataFrame([(name, counts[name]) for name in (*KPIS, *DERIVED)], PUBLISH_SCHEMA), errors


def publish_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Publish KPIs from the stored unified table of ``store`` into the same store."""
    report, errors = publish_kpis(spark, read_table(spark, store, UNIFIED_TABLE), store)
    if errors:
        raise RuntimeError(f"KPIs failed: {sorted(errors)}") from next(iter(errors.values()))
    return report


def run_refresh(
    spark: SparkSession,
    layout: ingest.IngestLayout,
    as_of: dt.date | str | None = None,
    history_store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load pending landing files, rebuild the unified table, republish the KPIs.

    ``as_of`` is the date that ages are counted to, today unless given.
    ``history_store`` holds base rows loaded before this pipeline (for example
    a migrated history); they are read together with the loaded tables.
    ``output`` is the folder or catalog database that receives the unified and
    KPI tables, the load's own store unless given. Stages run in order and a
    failed stage stops the later ones; a rerun resumes from the load
    checkpoints. Returns (stage, rows_written).
    """
    output = output or layout.store
    run_id, errors = ingest.ingest_all(spark, layout)
    if errors:
        raise RuntimeError(f"load failed for {sorted(errors)}") from next(iter(errors.values()))
    appended = ingest.ingest_report(spark, layout, run_id).groupBy().sum("rows_loaded").first()[0] or 0

    extra = [history_store] if history_store else []
    tables = read_base_tables(spark, layout.store, *extra)
    unified_rows = store_unified(spark, tables, output, as_of or dt.date.today()).count()

    report = publish_from_store(spark, output)
    published = report.groupBy().sum("row_count").first()[0] or 0
    return spark.createDataFrame(
        [("ingest", int(appended)), ("unify", int(unified_rows)), ("publish", int(published))],
        "stage string, rows_written long",
    )
