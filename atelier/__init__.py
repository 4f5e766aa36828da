"""Maintenance analytics on Apache Spark.

The package loads equipment, work-order and intervention data, profiles and
enriches it, joins it into one maintenance table and computes maintenance KPIs
(on-time rate, mean time to repair, costs, technician performance, the balance
of preventive and corrective work). Every operator is a function from
DataFrames to a DataFrame, so Catalyst sees whole plans and callers choose the
action.

Layout:

- ``atelier.config``, ``atelier.schemas``: labels, thresholds and table schemas.
- ``atelier.sources``: reading base tables and landing folders.
- ``atelier.functions``: column expressions shared by the operators.
- ``atelier.operators``: enrichment, joins, profiling, KPIs, data quality,
  current-state tables, reliability measures, distributions and models.
- ``atelier.plans``: jobs that read stored tables, run operators and write
  results (ingestion, the unified table, KPI publishing, the refresh run).
- ``atelier.streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
