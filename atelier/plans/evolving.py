"""Loading landing files whose columns move and grow.

A file loads if its header names every column of its entity, in any order, with
or without further ones. Values go to the column that the header names. The
schema of each entity is kept beside the loaded table: its own columns have their
declared types, and the type of a further column is inferred from the first files
that bring it. From then on the kept type counts, and values that don't fit are
rescued. Rows loaded before a column was known have NULL there.

Column names are told apart without regard to case, as Spark does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas
from atelier.operators.inference import infer_types, keep_schema, kept_schema
from atelier.plans.ingest import BATCH_COLUMN, IngestLayout, batch_files, loaded_schema, start_entity_load, store_batch
from atelier.session import materialize, path_exists
from atelier.sources import landing

HEADER_SCHEMA = "file_name string, names array<string>"


def _schemas(layout: IngestLayout) -> str:
    return f"{layout.state.rstrip('/')}/schemas"


def _headers(layout: IngestLayout, entity: str) -> str:
    return f"{layout.state.rstrip('/')}/loaded_headers/{entity}"


def stored_schema(spark: SparkSession, layout: IngestLayout, entity: str) -> T.StructType:
    """The kept columns of an entity, its own ones always included."""
    return kept_schema(spark, _schemas(layout), entity) or schemas.struct_type(schemas.DATA_FIELDS[entity])


def _reason(entity: str) -> Column:
    """Why a file with column ``names`` does not load; NULL if it does."""
    own = F.array(*map(F.lit, schemas.data_columns(entity)))
    lowered = F.transform("names", F.lower)
    reserved = F.exists("names", lambda n: (n == "") | n.startswith("_") | (F.lower(n) == BATCH_COLUMN))
    return (
        F.when(~F.col("is_utf8"), "not UTF-8")
        .when(F.size(F.array_except(own, F.col("names"))) > 0, "a column is missing")
        .when(F.size(F.array_distinct(lowered)) < F.size("names"), "a column is named twice")
        .when(reserved, "a column has no name or a reserved one")
    )


def _raw(name: str) -> Column:
    """Text of the field under the header ``name``; NULL where the file has no such column."""
    place = F.array_position(F.transform("names", F.lower), name.lower())
    return F.when(place > 0, F.get("_f", (place - 1).cast("int")))


def _widened(lines: DataFrame, files: DataFrame, known: T.StructType) -> T.StructType:
    """``known`` and the columns that only these files have, in the order of their names."""
    names = files.select(F.explode("names").alias("name")).groupBy(F.lower("name").alias("key")).agg(F.min("name").alias("name"))
    # One row per column that any header names, however many files there are.
    new = sorted(r.name for r in names.collect() if r.key not in {c.lower() for c in known.names})
    if not new:
        return known
    types = infer_types(lines, {name: _raw(name) for name in new})
    return T.StructType([*known.fields, *(T.StructField(name, types[name]) for name in new)])


def _process_batch(spark: SparkSession, layout: IngestLayout, entity: str, run_id: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = landing.numbered_lines(batch)
        heads = batch_files(lines).withColumn("names", landing.split_quoted(F.col("header")))
        files = materialize(heads.select("file_name", "names", _reason(entity).alias("reason")), "batch-files")
        loading = files.where("reason is null").select("file_name", "names")
        fields = lines.where("line_number > 0").join(loading, "file_name").withColumn("_f", landing.split_quoted(F.col("line")))
        right = F.size("_f") == F.size("names")

        known = stored_schema(spark, layout, entity)
        schema = _widened(fields.where(right), loading, known)
        if schema != known or not path_exists(spark, f"{_schemas(layout)}/{entity}"):
            keep_schema(spark, _schemas(layout), entity, schema)
        loading.write.mode("overwrite").parquet(f"{_headers(layout, entity)}/{BATCH_COLUMN}={batch_id}")
        rows = landing.typed_rows(fields.where(right), [(f.name, f.dataType) for f in schema.fields], _raw)
        store_batch(spark, layout, entity, run_id, batch_id, rows, landing.quarantined(fields.where(~right), entity), files)

    return handle


def load_evolving(spark: SparkSession, layout: IngestLayout, entity: str, max_files_per_trigger: int | None = None) -> str:
    """Load all pending files of an entity by the names in their headers; returns the run id.

    A rerun loads no file twice. A table is loaded either this way or with
    :func:`atelier.plans.ingest.load_entity`, as both keep track of files alike.
    """
    run_id = uuid.uuid4().hex
    start_entity_load(spark, layout, entity, run_id, max_files_per_trigger, _process_batch).awaitTermination()
    return run_id


def read_evolved(spark: SparkSession, layout: IngestLayout, entity: str) -> DataFrame:
    """The loaded table with every column known today, NULL in rows that were loaded before it; empty before the first load."""
    meta = [f for f in loaded_schema(entity).fields if f.name.startswith("_")]
    schema = T.StructType([*stored_schema(spark, layout, entity).fields, *meta])
    if not path_exists(spark, layout.table(entity)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(layout.table(entity))


def column_report(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """One row per entity and column of its kept schema: (entity, column_name, files, filled_values, data_type).

    ``files`` counts the loaded files that name the column, ``filled_values`` the
    loaded lines with a value there, rescued ones included.
    """
    reports = []
    for entity in schemas.ENTITIES:
        schema = stored_schema(spark, layout, entity)
        rescued = F.from_json(schemas.RESCUED, "map<string,string>")
        filled = [
            F.count_if(F.col(f"`{f.name}`").isNotNull() | F.coalesce(F.map_contains_key(rescued, f.name), F.lit(False))).alias(f"c{i}")
            for i, f in enumerate(schema.fields)
        ]
        columns = F.array(
            *(
                F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("filled_values"), F.lit(f.dataType.simpleString()).alias("data_type"))
                for i, f in enumerate(schema.fields)
            )
        )
        values = read_evolved(spark, layout, entity).agg(*filled).select(F.inline(columns))
        if path_exists(spark, _headers(layout, entity)):
            headers = spark.read.schema(HEADER_SCHEMA).parquet(_headers(layout, entity))
        else:
            headers = spark.createDataFrame([], HEADER_SCHEMA)
        named = headers.select(F.explode("names").alias("name")).groupBy(F.lower("name").alias("_key")).agg(F.count(F.lit(1)).alias("files"))
        joined = values.join(named, F.lower("column_name") == F.col("_key"), "left")
        reports.append(joined.select(F.lit(entity).alias("entity"), "column_name", F.coalesce("files", F.lit(0)).cast("long").alias("files"), "filled_values", "data_type"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
