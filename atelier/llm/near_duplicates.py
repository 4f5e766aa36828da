"""Near-duplicate documents: MinHash bands propose, sequential Bayesian tests prune, full sets decide.

Documents with the same set of word shingles are one from the start. Different
sets that agree in a band of their MinHash signatures fall into one bucket, and
buckets that share a document into one cluster. A cluster is a bound on where
links can be, not a result: inside it, each pair that shares a band is compared
a batch of hashes at a time and dropped as soon as the posterior probability
that it is similar enough falls under a chosen bound. That happens first on the
signatures alone, one byte a hash, which splits clusters of documents that have
only a frame in common. Texts are fetched for what is left, and pairs that pass
the same tests are compared on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.common import pieces, ragged, stored, text_bytes
from atelier.llm.components import connected_components
from atelier.llm.shingles import lower_ascii, mixed, shingle_sets, signatures

#: Documents compared in one task; larger clusters are compared block by block.
BLOCK = 512
#: Size of the filter that leaves out texts before they are shuffled.
FILTER_BITS = 1 << 26
#: Bands compared between two tests whether a pair stays in the race.
BATCH = 5


@dataclass(frozen=True)
class Similarity:
    """Which documents are near duplicates, and how sure the search is to find them.

    Shingles are of ``words`` words; documents are linked if ``percent`` of the
    union of their sets or more is in both. ``miss`` bounds the chance that a
    pair right at the threshold shares no band, and the posterior probability
    under which a pair is dropped.
    """

    words: int = 5
    percent: int = 80
    miss: float = 1e-6
    band: int = 5

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.band))

    def least_matches(self) -> np.ndarray:
        """Fewest equal hashes after each batch of bands with which a pair stays in the race.

        With every similarity equally likely at first, the posterior after m
        matches in n hashes is a beta distribution, whose upper tail is the
        chance of at most m successes in n + 1 trials at the threshold.
        """
        t, least = self.percent / 100, []
        for n in range(self.band * BATCH, self.band * (self.bands + BATCH), self.band * BATCH):
            n = min(n, self.band * self.bands)
            tail, m = 0.0, -1
            while tail < self.miss:
                m += 1
                tail += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            least.append(m)
        return np.array(least)


def _described(batches: Iterator[pa.RecordBatch], how: Similarity) -> Iterator[pa.RecordBatch]:
    """Size, identity (two hashes) and band keys of each document's set."""
    for batch in batches:
        data, rows = text_bytes(batch.column("text"))
        for low, high in pieces(rows):
            sets, at = shingle_sets(lower_ascii(data[rows[low] : rows[high]]), rows[low : high + 1] - rows[low], how.words)
            signed = signatures(sets, at, how.bands * how.band).astype(np.uint64)
            keys = np.zeros((high - low, how.bands), np.uint64)
            for k in range(how.band):
                keys = mixed(keys + signed[:, k :: how.band] + np.arange(how.bands, dtype=np.uint64) * np.uint64(1 << 40))
            short = signed.astype(np.uint8)
            sums = np.concatenate([[0], np.cumsum(sets, dtype=np.uint64)])
            scrambled = np.concatenate([[0], np.cumsum(mixed(sets + np.uint64(1)), dtype=np.uint64)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(low, high - low),
                    pa.array(np.diff(at).astype(np.int64)),
                    pa.array((sums[at[1:]] - sums[at[:-1]]).view(np.int64)),
                    pa.array((scrambled[at[1:]] - scrambled[at[:-1]]).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, how.bands, dtype=np.int32), keys.view(np.int64).ravel()),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                ],
                ["id", "n_shingles", "set_a", "set_b", "bands", "signature"],
            )


def _linked(ids: pa.Array, block: np.ndarray, size: np.ndarray, signed: np.ndarray, how: Similarity, confirmed: Callable) -> pa.Table:
    """Links each document of a block pair to the smallest id that it reaches over pairs that pass all tests.

    Rows are in the order of ids. ``confirmed(x, near)`` tells which rows of
    ``near`` are linked with row ``x``. Pairs that are connected already are
    not compared.
    """
    across = len(np.unique(block)) > 1
    least = how.least_matches()
    component = np.arange(len(size))
    for x in range(1, len(size)):
        near = (component[:x] != component[x]) & (100 * np.minimum(size[:x], size[x]) >= how.percent * np.maximum(size[:x], size[x]))
        if across:
            near &= block[:x] != block[x]
        near = np.flatnonzero(near)
        matches, banded = np.zeros(len(near), np.int64), np.zeros(len(near), bool)
        for turn, enough in enumerate(least):
            if not len(near):
                break
            part = slice(turn * how.band * BATCH, (turn + 1) * how.band * BATCH)
            equal = (signed[near, part] == signed[x, part]).reshape(len(near), -1, how.band).sum(2)
            matches += equal.sum(1)
            banded |= (equal == how.band).any(1)
            stay = matches >= enough
            near, matches, banded = near[stay], matches[stay], banded[stay]
        near = near[banded]
        if not len(near):
            continue
        for y in near[confirmed(x, near)]:
            if component[y] != component[x]:
                component[component == component[y]] = component[x]
    _, first, member = np.unique(component, return_index=True, return_inverse=True)
    linked = np.flatnonzero(first[member] != np.arange(len(size)))
    return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(first[member][linked]))})


def _plausible(group: pa.Table, how: Similarity) -> pa.Table:
    """Links over pairs whose signatures pass the tests."""
    group = group.take(pc.sort_indices(group.column("id"))).combine_chunks()
    signed = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(group), -1)
    sizes, blocks = (group.column(c).to_numpy() for c in ("n_shingles", "block"))
    return _linked(group.column("id").combine_chunks(), blocks, sizes, signed, how, lambda x, near: np.ones(len(near), bool))


def _links(group: pa.Table, how: Similarity) -> pa.Table:
    """Links over pairs whose full sets are similar enough."""
    group = group.take(pc.sort_indices(group.column("id")))
    data, rows = text_bytes(group.column("text"))
    sets, at = shingle_sets(lower_ascii(data), rows, how.words)
    _, shingle = np.unique(sets, return_inverse=True)
    size = np.diff(at)
    marked = np.zeros(int(shingle.max()) + 1 if len(shingle) else 0, bool)

    def confirmed(x: int, near: np.ndarray) -> np.ndarray:
        marked[shingle[at[x] : at[x + 1]]] = True
        ends = np.cumsum(size[near])
        both = np.add.reduceat(marked[shingle[ragged(at[near], size[near])]], ends - size[near], dtype=np.int64)
        marked[shingle[at[x] : at[x + 1]]] = False
        return 100 * both >= how.percent * (size[near] + size[x] - both)

    signed = signatures(sets, at, how.bands * how.band)
    return _linked(group.column("id").combine_chunks(), group.column("block").to_numpy(), size, signed, how, confirmed)


def _tasks(clusters: DataFrame) -> DataFrame:
    """Who is compared with whom: every block of a cluster meets every other one, and itself, in one task each.

    One row per document and task: (id, component, block, i, j). It is stored, so
    that Spark knows its size when it plans the join with what is compared.
    """
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    member = clusters.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "n").cast("int"))
    meets = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    tasks = meets.select(F.col("node").alias("id"), "component", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return stored(tasks, "near-tasks")


def _among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose id is not in ``wanted``, at no shuffle of ``rows``.

    Each wanted id sets one of ``FILTER_BITS`` bits, so the filter that every task
    gets has at most that size, 8 MB, whatever the corpus holds. Ids that share a
    bit with a wanted one stay, for the join that follows to drop.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    marks = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(place) == marks["bucket"]).where(marked).drop("bucket", "bits")


def near_duplicates(docs: DataFrame, how: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Component of each document: (doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    Words are compared without regard to the case of A to Z. ``component_id``
    is the smallest id reachable over links, the document itself included, and
    ``kept`` marks the documents that have that id. Documents without words are
    linked with nothing, nor are rows without an id, whose component is null
    and which are kept. Rows that share an id are one document with all their
    links.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    described = stored(
        source.mapInArrow(lambda batches: _described(batches, how), f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"),
        "near-sets",
    )
    same = ["n_shingles", "set_a", "set_b"]
    sets = stored(described.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first"), F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature")), "near-distinct")

    banded = sets.select("first", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("first").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(banded.join(buckets, "key").select(F.col("first").alias("a"), "b"))

    signed = sets.select(F.col("first").alias("id"), "n_shingles", "signature")
    plausible = signed.join(_tasks(clusters), "id").groupBy("component", "i", "j").applyInArrow(lambda group: _plausible(group, how), f"a {kind}, b {kind}")
    tasks = _tasks(connected_components(plausible))
    compared = _among(source, tasks).join(tasks, "id").groupBy("component", "i", "j").applyInArrow(lambda group: _links(group, how), f"a {kind}, b {kind}")
    found = connected_components(compared)

    named = described.drop("bands", "signature").join(sets.select(*same, "first"), same, "left").join(found.withColumnRenamed("node", "first"), "first", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return named.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, how: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, all columns unchanged, without the near duplicates of documents with a smaller id."""
    dropped = near_duplicates(docs, how, doc_id, text).where("not kept").select(F.col(doc_id).alias("dropped")).distinct()
    return docs.join(dropped, docs[doc_id] == dropped["dropped"], "left_anti")
