"""What the stages of the corpus pipeline keep: every column whatever its name, and documents in known languages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from rows import odd_texts, prose, table

from atelier.llm import decontamination, language_id, mixing, near_duplicates, sharding

#: Names that the stages could use for columns of their own.
NAMES = ("_id", "_crc", "_turn", "_times", "_copy", "id", "crc", "turn", "row", "times", "copy", "size", "part", "component", "block", "shard", "slot", "a.b")


def made_up(alphabet: str, seed: int, words: int = 60) -> str:
    """Text in a made-up language: words from a small stock that ``alphabet`` decides."""
    stock, draw = random.Random(alphabet), random.Random(seed)
    lexicon = ["".join(stock.choices(alphabet, k=stock.randint(2, 8))) for _ in range(80)]
    return " ".join(draw.choices(lexicon, k=words))


def test_columns_of_any_name_survive_all_stages(spark):
    docs = table(spark, [*odd_texts(), *(prose(i, 40) for i in range(40))]).drop("shard")
    docs = docs.withColumns({name: F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")) for name in NAMES}).withColumn("lang", F.lit("xx"))
    benchmark = spark.createDataFrame([(1, prose(7, 40))], "item_id long, text string")
    steps = [
        lambda d: language_id.keep_identified(d, language_id.learn(d)),
        near_duplicates.keep_one_of_each,
        lambda d: decontamination.without_leaks(d, benchmark),
        mixing.repeat_to_weights,
    ]
    for step in steps:
        docs = step(docs)
        assert docs.columns == [*table(spark, []).drop("shard").columns, *NAMES]
    placed = sharding.with_shards(docs)
    assert sorted(placed.columns) == sorted(docs.columns)
    rows = placed.collect()
    assert len(rows) > 30 and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in NAMES if name not in ("shard", "slot"))
    assert all(isinstance(r.shard, int) for r in rows)


def test_documents_in_a_language_without_labels_are_dropped(spark):
    known, other = "abcdefghijkl", "ghijklmnopqr"
    labelled = spark.createDataFrame([(made_up(known, i), "known") for i in range(200)], "text string, lang string")
    docs = table(spark, [made_up(known, 1000 + i) for i in range(50)] + [made_up(other, i) for i in range(50)] + [None, "12 !?", made_up(known, 1)[:5]])
    kept = {r.doc_id for r in language_id.keep_identified(docs, language_id.learn(labelled)).collect()}
    assert kept == {*range(50), 102}
