"""Replacing partitions of a stored table by rows made from them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from atelier.session import shared_dir
from atelier.sources.tables import replace_partitions


def test_partitions_are_replaced_by_rows_made_from_them(spark, scratch):
    path = f"{scratch}/numbers"
    spark.range(12).select("id", (F.col("id") % 4).cast("int").alias("part")).write.partitionBy("part").parquet(path)
    work = Path(shared_dir(spark).removeprefix("file:"), "atelier")
    copies = set(work.glob("*"))
    rows = spark.read.parquet(path).where("part in (0, 1, 2) and id < 6 and part != 2").withColumn("id", F.col("id") + 100)
    replace_partitions(rows, path, "part", [0, 1, 2])
    left = {(r.id, r.part) for r in spark.read.parquet(path).collect()}
    assert left == {(100, 0), (104, 0), (101, 1), (105, 1), (3, 3), (7, 3), (11, 3)}
    assert set(work.glob("*")) == copies, "the rows were stored a second time"
