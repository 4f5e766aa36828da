"""Column expressions: banding, scoring, rounding, day arithmetic.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(value, bands: Iterable[tuple[float, str]], last: str) -> Column:
    """Label ``value`` by the first band whose exclusive upper bound exceeds it.

    A value equal to a cut takes the higher band, and NULL falls into ``last``.
    """
    value = _col(value)
    expr = None
    for upper, label in bands:
        cond = value < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(last))


def score(value, scores: Iterable[tuple[str, int]], default: int) -> Column:
    """Map exact labels to integer scores; anything else, NULL included, gets ``default``."""
    value = _col(value)
    expr = None
    for label, points in scores:
        cond = value == F.lit(label)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(default)).cast("int")


def round2(value, scale: int = 2) -> Column:
    """Round half up (on the decimal value) to ``scale`` places, as a double."""
    return F.round(_col(value), scale).cast("double")


def pct(numerator, denominator, scale: int = 2) -> Column:
    """``100 * numerator / denominator`` in exact decimal arithmetic, rounded half up.

    NULL when the denominator is zero or NULL.
    """
    num = _col(numerator).cast("decimal(20,0)")
    den = _col(denominator).cast("decimal(20,0)")
    ratio = F.try_divide(num * F.lit(100).cast("decimal(3,0)"), den)
    return F.when(den != 0, F.round(ratio, scale)).cast("double")


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def month_text(date) -> Column:
    """The ``yyyy-MM`` month of a date; NULL stays NULL."""
    return F.date_format(_col(date), "yyyy-MM")
