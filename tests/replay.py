"""Write a base table as per-load-month Parquet files so a file stream replays it in load order."""

from __future__ import annotations

from pyspark.sql import functions as F

from atelier import schemas
from atelier.sources.tables import read_base_table


def replay(spark, folder, entity, out, flush=False):
    df = read_base_table(spark, folder, entity)
    months = [r.m for r in df.select(F.date_format(schemas.INGESTED_AT, "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]
    for i, m in enumerate(months):
        df.where(F.date_format(schemas.INGESTED_AT, "yyyy-MM") == m).coalesce(1).write.parquet(f"{out}/batch={i:05d}")
    if flush:
        schema = schemas.base_schema(entity)
        last = spark.range(1).select(
            *[
                (F.lit("2100-01-01 00:00:00").cast("timestamp_ntz") if f.name == schemas.INGESTED_AT else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in schema.fields
            ]
        )
        last.write.parquet(f"{out}/batch={len(months):05d}")
        last.write.parquet(f"{out}/batch={len(months) + 1:05d}")
    stream = spark.readStream.schema(schemas.base_schema(entity).add("batch", "string")).option("maxFilesPerTrigger", 1).parquet(out)
    return stream.drop("batch"), df
