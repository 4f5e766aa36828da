"""Reading and writing stored tables.

A table store is a folder holding one ``<name>.parquet`` file or folder per
table, or a catalog database whose tables go by their names. Reads cast every column to its declared type once, so all later
operators take typed input; the casts are no-ops on typed Parquet and Catalyst
drops them.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier import schemas


class BaseTables(NamedTuple):
    equipments: DataFrame
    work_orders: DataFrame
    interventions: DataFrame


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, entity: str) -> DataFrame:
    """Project a base table to its declared columns and types, in table order.

    Extra columns (such as a load-batch partition column) are dropped.
    """
    schema = schemas.base_schema(entity)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def is_catalog_store(store: str) -> bool:
    """A store without a path separator or scheme names a catalog database (``catalog.schema`` or ``schema``)."""
    return "/" not in store and ":" not in store


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One stored table as it is, from a folder store or a catalog database."""
    if is_catalog_store(store):
        return spark.read.table(f"{store}.{name}")
    return spark.read.parquet(table_path(store, name))


def read_base_table(spark: SparkSession, store: str, entity: str) -> DataFrame:
    """One base table, typed, from a folder store or a catalog database.

    Reading a folder with the declared schema also works on an empty table folder.
    """
    if is_catalog_store(store):
        return typed(spark.read.table(f"{store}.{entity}"), entity)
    df = spark.read.schema(schemas.base_schema(entity)).parquet(table_path(store, entity))
    return typed(df, entity)


def read_base_tables(spark: SparkSession, store: str, *more_stores: str) -> BaseTables:
    """The three base tables of a store, typed; rows of further stores are appended."""
    tables = [read_base_table(spark, store, e) for e in schemas.ENTITIES]
    for extra in more_stores:
        tables = [t.unionByName(read_base_table(spark, extra, e)) for t, e in zip(tables, schemas.ENTITIES)]
    return BaseTables(*tables)


def read_landing_table(spark: SparkSession, store: str) -> DataFrame:
    """The landing-folder listing stored as a table (file_name, modified_at, size_bytes, body)."""
    schema = schemas.LANDING_FILES_SCHEMA
    df = read_table(spark, store, "landing_files")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_table(df: DataFrame, store: str, name: str) -> str:
    """Replace a stored table's contents; returns its path, or its full name in a catalog database.

    Plain Parquet has no atomic replace: readers can see the table missing
    while it is rewritten.
    """
    if is_catalog_store(store):
        df.write.mode("overwrite").saveAsTable(f"{store}.{name}")
        return f"{store}.{name}"
    path = table_path(store, name)
    df.write.mode("overwrite").parquet(path)
    return path


def _file_names(spark: SparkSession, folder: str) -> set[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in files.listStatus(path)} if files.exists(path) else set()


def replace_partitions(rows: DataFrame, path: str, column: str, values: Iterable[int]) -> None:
    """Replace the partitions of a Parquet table in which ``column`` has one of ``values`` by ``rows``.

    All other partitions stay untouched. ``rows`` may be made from the partitions
    it replaces: a dynamic overwrite moves the new files in only after all of them
    are written. A partition for which it has no row is left empty. Each partition
    is replaced as a whole, so a job that dies in between leaves some of them old
    and some new, and can be run again.
    """
    spark = rows.sparkSession
    folders = [f"{path}/{column}={value}" for value in set(values)]
    before = {folder: _file_names(spark, folder) for folder in folders}
    rows.hint("rebalance", F.col(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    for folder, names in before.items():
        if _file_names(spark, folder) == names:
            spark.createDataFrame([], rows.drop(column).schema).write.mode("overwrite").parquet(folder)
