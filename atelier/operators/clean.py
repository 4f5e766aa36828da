"""Cleaning base rows: rescued values, codes and labels in one way of writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import config, schemas

DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
AMOUNT = r"^(-?[0-9]+)(?:[.,]([0-9]+))?(?: €)?\z"
#: Columns that hold codes of equipment, orders, interventions or technicians.
CODES = ("equipment_id", "work_order_id", "intervention_id", "assigned_technician")


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def _label(text: Column, labels: tuple[str, ...]) -> Column:
    """The label that ``text`` equals without regard to case and accents, else ``text``."""
    folded = F.collate(text, "UNICODE_CI_AI")
    return F.coalesce(*[F.when(folded == F.lit(label), F.lit(label)) for label in labels], text)


def _recovered(name: str, dtype: T.DataType) -> Column:
    """A value that did not parse at load time, from its raw text: day-first dates, decimal commas, euro signs."""
    raw = F.get_json_object(schemas.RESCUED, f"$.{name}")
    if isinstance(dtype, T.DateType):
        text = F.when(raw.rlike(DAY_FIRST), F.regexp_replace(raw, DAY_FIRST, "$3-$2-$1"))
    else:
        text = F.when(raw.rlike(AMOUNT), F.regexp_replace(F.regexp_replace(raw, " €", ""), ",", "."))
    return F.coalesce(F.col(name), text.try_cast(dtype))


def clean_rows(rows: DataFrame, entity: str) -> DataFrame:
    """Base rows with recovered values, upper-case codes without outer white space, and labels as configured.

    Every row and all its other columns stay. A label that is not known only
    loses its outer white space.
    """
    columns = {}
    for name, dtype in schemas.DATA_FIELDS[entity]:
        if name in CODES:
            columns[name] = F.upper(_trimmed(F.col(name)))
        elif name in config.LABELS[entity]:
            columns[name] = _label(_trimmed(F.col(name)), config.LABELS[entity][name])
        elif isinstance(dtype, (T.DateType, T.DoubleType)):
            columns[name] = _recovered(name, dtype)
    return rows.withColumns(columns)
