"""Independent SQL statements (DuckDB dialect) of what the exact-result queries return.

Each ``<name>.sql`` file is an independent statement of one query over the
base tables registered as views under their own names. ``{{other}}`` inlines
another file as a subquery, so shared steps (the enriched tables, the
unified table, the current-state tables) are written once. The test suite
runs these statements in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Names of the statements that describe a published query."""
    helpers = {"enriched_equipment", "enriched_work_orders", "enriched_interventions", "maintenance_unified"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in helpers)


def load(name: str) -> str:
    """The statement for ``name`` with every ``{{other}}`` inlined."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return _REF.sub(lambda m: load(m.group(1)).rstrip().rstrip(";"), text)
