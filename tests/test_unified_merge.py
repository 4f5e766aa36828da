"""The incrementally merged unified table equals a full rebuild, as a multiset of rows."""

from __future__ import annotations

import os

from atelier.plans import jobs


def test_incremental_equals_rebuild(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    merged = jobs.merge_unified_incremental(spark, folder)
    full = jobs.build_maintenance_unified(spark, folder)
    assert merged.count() == full.count()
    assert merged.exceptAll(full).count() == 0
    assert full.exceptAll(merged).count() == 0
