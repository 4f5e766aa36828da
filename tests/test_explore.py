"""Values of the previews and of the NULL profile on small made-up tables."""

from __future__ import annotations

from fixtures import equipments, interventions, work_orders

from atelier.operators import explore


def test_preview_shows_the_first_rows_in_order(spark):
    rows = explore.preview_rows(work_orders(spark).repartition(3), ["work_order_id", "priority"], 2, order_by=["work_order_id"])
    assert [tuple(r) for r in rows.collect()] == [("W1", "Normal"), ("W2", "Très urgent")]


def test_null_profile_counts_each_column(spark):
    tables = {"equipments": equipments(spark), "work_orders": work_orders(spark), "interventions": interventions(spark)}
    profile = {tuple(r)[:2]: tuple(r)[2:] for r in explore.null_profile(tables).collect()}
    expected = {(name, c): sum(r[c] is None for r in df.collect()) for name, df in tables.items() for c in df.columns}
    assert {key: values[0] for key, values in profile.items()} == expected
    assert expected["work_orders", "completion_date"] == 2
