"""Shards of near-equal size by sampled splitters.

Documents are ordered by a key, the hash of their text, so that equal texts lie
side by side. A sample of keys, drawn in proportion to size, gives quantile
boundaries that cut this order into many ranges, which are then measured
exactly. An overfull range, as when one text makes up a large part of the
corpus, is subdivided by a hash of the document id. Runs of neighbouring parts
become shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.common import stored

_ROWS = "doc_id {id}, size long, text_crc32 long, key long, spread long"


def assign(
    docs: DataFrame,
    shards: int = 8,
    doc_id: str = "doc_id",
    text: str = "text",
    ranges_per_shard: int = 128,
    sample_keys: int = 50_000,
) -> DataFrame:
    """Shard and slot of every row of ``docs``: (doc_id, size, text_crc32, shard, slot).

    ``size`` is the text's length in UTF-8 bytes plus 1; a null text counts as
    empty. Shards 0 to ``shards`` - 1 hold nearly equal sizes: they differ by
    about 1/``ranges_per_shard`` of a shard, or by one document where that is
    larger. Equal texts share a shard unless they overfill a range. ``slot``
    counts from 0 without gaps in each shard. The sample (about
    ``sample_keys`` keys) only places boundaries; every size that decides is
    measured over all rows. An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).alias("key"),
            F.xxhash64(F.col(doc_id), F.lit("spread")).alias("spread"),
        ),
        "shard-keys",
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(1))).first()[0]
    ranges = shards * ranges_per_shard
    splitters = _splitters(rows, total, ranges, sample_keys)

    whole = rows.mapInArrow(_placed(splitters, np.ones(ranges, np.int64)), _ROWS.format(id=kind) + ", part long")
    measured = whole.groupBy("part").agg(F.sum("size").alias("size")).collect()
    pieces = np.ones(ranges, np.int64)
    for r in measured:
        pieces[r.part] = max(1, -(-r.size * ranges // total) if r.size * ranges > 2 * total else 1)

    placed = rows.mapInArrow(_placed(splitters, pieces), _ROWS.format(id=kind) + ", part long")
    parts = placed.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("part").collect()
    before, counts, table = 0, [0] * shards, []
    for r in parts:
        shard = min(shards - 1, (2 * before + r.size) * shards // (2 * total))
        table.append((r.part, shard, counts[shard]))
        counts[shard] += r.n
        before += r.size
    # One row a part: no more than three times ``ranges``, whatever the corpus holds.
    offsets = docs.sparkSession.createDataFrame(table, "part long, shard int, first long")
    number = F.row_number().over(Window.partitionBy("part").orderBy("key", "doc_id", "spread", "size")) - 1
    return (
        placed.withColumn("at", number)
        .join(F.broadcast(offsets), "part")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at")).alias("slot"))
    )


def with_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with their ``shard`` and ``slot``; columns of these names are replaced.

    Rows with equal ids and texts are interchangeable: each gets a slot of its own.
    """
    places = assign(docs, shards, doc_id, text)
    crc = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    # The row travels as one value, so no name of its columns can clash with those beside it.
    kept = docs.drop("shard", "slot").select(F.col(doc_id).alias("id"), crc.alias("crc"), F.struct("*").alias("row"))
    turn = Window.partitionBy("id", "crc")
    left = kept.withColumn("turn", F.row_number().over(turn.orderBy(F.lit(0))))
    right = places.select(F.col("doc_id").alias("id"), F.col("text_crc32").alias("crc"), "shard", "slot").withColumn("turn", F.row_number().over(turn.orderBy("shard", "slot")))
    same = left["id"].eqNullSafe(right["id"]) & (left["crc"] == right["crc"]) & (left["turn"] == right["turn"])
    return left.join(right, same).select("row.*", "shard", "slot")


def _splitters(rows: DataFrame, total: int, ranges: int, sample_keys: int) -> np.ndarray:
    """Keys at the size-weighted quantiles of a sample in which size decides the chance to be drawn."""
    expected = F.col("size") * F.lit(sample_keys / total)
    unit = F.pmod(F.xxhash64("spread", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = rows.select("key", F.floor(expected + unit).alias("n")).where("n > 0").groupBy("key").agg(F.sum("n").alias("n")).toPandas().sort_values("key")
    if drawn.empty:
        return np.empty(0, np.int64)
    sums = drawn["n"].to_numpy().cumsum()
    targets = sums[-1] * np.arange(1, ranges) / ranges
    return np.unique(drawn["key"].to_numpy()[np.searchsorted(sums, targets)])


def _placed(splitters: np.ndarray, pieces: np.ndarray):
    """Adds the part of each row: its range, and its piece where the range is subdivided."""
    first = np.concatenate([[0], np.cumsum(pieces)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(splitters, batch.column("key").to_numpy(), "left")
            piece = (batch.column("spread").to_numpy().view(np.uint64) >> np.uint64(16)).astype(np.int64) % pieces[at]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first[at] + piece)], [*batch.schema.names, "part"])

    return run
