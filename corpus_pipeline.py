"""From raw documents to a sharded training corpus, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` stores
what a stage returns and hands the stored rows to the next one, so a lost
executor never costs more than the stage that runs. All stages but the last
return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import decontamination, language_id, mixing, near_duplicates, sharding
from atelier.llm.common import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter and those in none of the labelled languages."""
    return language_id.keep_identified(docs, language_id.learn(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources come near their target weights."""
    return mixing.repeat_to_weights(docs)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds to each document its shard, of near-equal bytes, and its slot in the shard."""
    return sharding.with_shards(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark items", no_benchmarks),
    ("source weights", weighted_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
