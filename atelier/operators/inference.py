"""Inferring entity schemas from landing files, and keeping them between runs.

For each entity the column names come from the header most of its routed
files share, and each column's type from every non-empty value under that
header: a column is a date, a timestamp or a decimal only if all its values
have that exact form, otherwise it is text. The work is one aggregation over
exploded fields, so it scales with the files. The result is stored as
StructType JSON per entity and reused on later runs instead of re-inferring.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas
from atelier.session import path_exists
from atelier.sources import landing

_TYPES = (
    ("date", landing.DATE_PATTERN),
    ("timestamp_ntz", landing.TIMESTAMP_PATTERN),
    ("double", landing.DECIMAL_PATTERN),
)


def infer_columns(files: DataFrame) -> DataFrame:
    """(entity, position, column_name, data_type) per column of each entity's dominant header."""
    routed = landing.routed(files).where(F.col("body") != "")
    headers = routed.select("entity", "file_name", landing._header(F.col("body")).alias("header"))
    dominant = (
        headers.groupBy("entity", "header")
        .agg(F.count(F.lit(1)).alias("files"))
        .withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy("entity").orderBy(F.col("files").desc(), F.col("header"))
            ),
        )
        .where("_rank = 1")
        .select("entity", "header")
    )
    names = dominant.select(
        "entity", F.posexplode(F.split("header", ",", -1)).alias("position", "column_name")
    )
    chosen = headers.join(dominant, ["entity", "header"], "left_semi").select("file_name")
    lines = landing.route_landing_files(routed.join(chosen, "file_name", "left_semi").drop("entity"))
    values = lines.select("entity", F.posexplode(F.split("line", ",", -1)).alias("position", "value")).where(
        F.col("value") != ""
    )
    checks = values.groupBy("entity", "position").agg(
        *[F.bool_and(F.col("value").rlike(p)).alias(t) for t, p in _TYPES]
    )
    dtype = F.lit("string")
    for t, _ in reversed(_TYPES):
        dtype = F.when(F.coalesce(F.col(t), F.lit(False)), F.lit(t)).otherwise(dtype)
    return (
        names.join(checks, ["entity", "position"], "left")
        .select("entity", F.col("position").cast("int"), "column_name", dtype.alias("data_type"))
        .orderBy("entity", "position")
    )


def _schema_path(folder: str, entity: str) -> str:
    return f"{folder.rstrip('/')}/{entity}"


def kept_schema(spark: SparkSession, folder: str, entity: str) -> T.StructType | None:
    """The schema kept for an entity in ``folder``, or None."""
    path = _schema_path(folder, entity)
    row = spark.read.text(path).first() if path_exists(spark, path) else None
    return T.StructType.fromJson(json.loads(row.value)) if row else None


def keep_schema(spark: SparkSession, folder: str, entity: str, schema: T.StructType) -> None:
    """Keep an entity's schema in ``folder``: one small JSON text, on the shared storage that Spark writes to."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(_schema_path(folder, entity))


def infer_and_keep(spark: SparkSession, files: DataFrame, folder: str) -> dict[str, T.StructType]:
    """Schemas per entity: read from ``folder`` where kept there, inferred and kept for the others.

    An entity whose first file arrives after earlier runs is inferred then.
    """
    kept = {e: schema for e in schemas.ENTITIES if (schema := kept_schema(spark, folder, e))}
    missing = [e for e in schemas.ENTITIES if e not in kept]
    if not missing:
        return kept
    inferred = infer_columns(files.where(landing.entity_of(F.col("file_name")).isin(missing))).collect()
    for entity in {r.entity for r in inferred}:
        columns = sorted((r for r in inferred if r.entity == entity), key=lambda r: r.position)
        kept[entity] = T.StructType([T.StructField(c.column_name, T._parse_datatype_string(c.data_type)) for c in columns])
        keep_schema(spark, folder, entity, kept[entity])
    return kept


def infer_types(rows: DataFrame, raw: dict[str, Column], share: float = 0.9) -> dict[str, T.DataType]:
    """Type of each column of raw text: the first that fits ``share`` of its non-empty values or more, else text.

    What doesn't fit is for the load to set aside. A column without values is text.
    """
    tests = [F.count_if(text != "").alias(f"n{i}") for i, text in enumerate(raw.values())]
    tests += [F.count_if(text.rlike(p)).alias(f"{t}{i}") for i, text in enumerate(raw.values()) for t, p in _TYPES]
    counts = rows.agg(*tests).first()
    types = {}
    for i, name in enumerate(raw):
        fits = (t for t, _ in _TYPES if counts[f"n{i}"] and counts[f"{t}{i}"] >= share * counts[f"n{i}"])
        types[name] = T._parse_datatype_string(next(fits, "string"))
    return types


def inferred_schema_table(spark: SparkSession, kept: dict[str, T.StructType]) -> DataFrame:
    """The kept schemas as rows: entity, position, column_name, data_type, column_count."""
    rows = [
        (entity, i, f.name, f.dataType.simpleString(), len(schema.fields))
        for entity, schema in sorted(kept.items())
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows, "entity string, position int, column_name string, data_type string, column_count int"
    )
