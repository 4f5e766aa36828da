"""Made-up documents for the tests: plain prose, copies, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, spans string"


def prose(seed: int, words: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghijklmnop", k=source.randint(2, 9))) for _ in range(words))


def table(spark: SparkSession, texts: list, **columns) -> DataFrame:
    """Documents numbered from 0, with extra columns whose names the operators use themselves."""
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts() -> list:
    """Copies, near copies, shared passages, ties, runs of one letter, and texts that are null, empty or blank."""
    base, passage = prose(1, 120), prose(2, 40)
    near = base.replace(base.split()[60], "changed", 1)
    return [base, None, "", " \t\n", base, near, f"{prose(3, 30)} {passage} {prose(4, 30)}", f"{passage} {prose(5, 9)}", "a" * 500, "a" * 230,
            f"{passage} é {passage}", "one", "one two", "One two", prose(6, 3000), base.upper(), "ß " * 90, "ß " * 90 + "end"]
