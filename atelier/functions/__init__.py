"""Column expressions shared by the operators."""

from atelier.functions.columns import band, days_between, month_text, pct, round2, score

__all__ = ["band", "days_between", "month_text", "pct", "round2", "score"]
