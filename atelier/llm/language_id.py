"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``order`` bytes. A byte that
was seen after the current context costs its share there; otherwise the coder
pays an escape and tries the next shorter context, down to all 256 bytes being
equally likely. What an escape may still code is renormalised over the bytes
that the longer context has not seen, so the probabilities of all 256 bytes add
up to one and the sum of their logarithms is an exact code length. The language
whose frozen tree codes a text in the fewest bits is its language.

The trees of all languages share one set of nodes, so a text is walked once:
``cost(byte) = symbol_bits[longest known string that ends with it] +
escape_bits[longest known context before it]`` for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.common import text_bytes

UNDETERMINED = "und"
PIECE = 1 << 19
#: Texts of a language are summed in 2 to this power slices of their hashes.
SLICE_BITS = 12


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics. Node 0 is the empty string; ``child[node, code[byte]]`` is 0 where there is none."""

    languages: list[str]
    order: int
    code: np.ndarray
    child: np.ndarray
    symbol_bits: np.ndarray
    escape_bits: np.ndarray


def _grams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Counts of all strings of 1 to order + 1 bytes, packed as (bytes, length) into a long."""
    for batch in batches:
        names = batch.column("lang")
        for lang in pc.unique(names).to_pylist():
            data, rows = text_bytes(batch.column("text").filter(pc.equal(names, lang)))
            into = np.arange(len(data)) - np.repeat(rows[:-1], np.diff(rows))
            packed = np.zeros(len(data), np.int64)
            for length in range(1, order + 2):
                packed[length - 1 :] |= data[: len(data) - length + 1].astype(np.int64) << (8 * (length - 1))
                found, n = np.unique(packed[into >= length - 1] << 4 | length, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"],
                )


def learn(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    bytes_per_language: int = 1_000_000,
    min_count: int = 3,
) -> ContextTrees:
    """Context trees from the rows of ``labelled`` that have a text and a language.

    Every label is learned, from distinct texts in the order of their hashes
    until they hold ``bytes_per_language`` bytes (all of them where there are
    fewer). At least one text is taken, and of each no more than its first
    ``bytes_per_language`` characters. Strings seen fewer than ``min_count``
    times in a language are left out of its tree; a label without any other
    string has no tree. Without any labelled text, no language is learned.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text != ''")
    rows = rows.select("lang", F.substring("text", 1, bytes_per_language).alias("text")).select("*", F.xxhash64("text").alias("place"), F.octet_length("text").cast("long").alias("size"))
    # Copies have equal hashes and count once. Sums over slices of the hashes come first, so no task orders a whole language.
    distinct = rows.groupBy("lang", "place").agg(F.max("size").alias("size")).withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = distinct.groupBy("lang", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = F.sum("slice_size").over(Window.partitionBy("lang").orderBy("slice")) - F.col("slice_size")
    reached = slices.withColumn("earlier", earlier).where(F.col("earlier") < bytes_per_language)
    before = F.col("earlier") + F.sum("size").over(Window.partitionBy("lang", "slice").orderBy("place")) - F.col("size")
    chosen = distinct.join(reached, ["lang", "slice"]).withColumn("before", before).where(F.col("before") < bytes_per_language)
    last = chosen.groupBy("lang").agg(F.max("place").alias("last"))
    sample = rows.join(F.broadcast(last), "lang").where(F.col("place") <= F.col("last")).groupBy("lang", "place").agg(F.first("text").alias("text")).select("lang", "text")
    counts = (
        sample.mapInArrow(lambda batches: _grams(batches, order), "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
        .toArrow()
    )
    if not counts.num_rows:
        none = np.zeros((0, 1), np.float32)
        return ContextTrees([], order, np.zeros(256, np.int64), np.zeros((1, 1), np.int32), none, none)
    return _trees(counts, order)


def _trees(counts: pa.Table, order: int) -> ContextTrees:
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    gram = counts["gram"].to_numpy()
    length = gram & 15
    # Sorted by length; within a node list, position + 1 is the node's number.
    nodes = np.unique((length << 56) | (gram >> 4))
    number = np.searchsorted(nodes, (length << 56) | (gram >> 4)) + 1
    n = np.zeros((len(languages), len(nodes) + 1))
    n[pc.index_in(counts["lang"], pa.array(languages)).to_numpy(), number] = counts["n"].to_numpy()

    size, packed = nodes >> 56, nodes & ((1 << 56) - 1)
    last = (packed & 255).astype(np.int64)

    def node_of(lengths: np.ndarray, strings: np.ndarray) -> np.ndarray:
        at = np.searchsorted(nodes, (lengths << 56) | strings)
        return np.where(lengths > 0, at + 1, 0)

    # The packed form holds the latest byte lowest: dropping it leaves the context.
    context = np.concatenate([[0], node_of(size - 1, packed >> 8)])
    shorter = np.concatenate([[0], node_of(size - 1, packed & ((1 << (8 * (size - 1))) - 1))])

    used = np.unique(last)
    code = np.zeros(256, np.int64)
    code[used] = np.arange(1, len(used) + 1)
    child = np.zeros((int((size <= order).sum()) + 1, len(used) + 1), np.int32)
    child[context[1:], code[last]] = np.arange(1, len(nodes) + 1)

    bits = np.zeros_like(n)
    escape = np.zeros_like(n)
    bits[:, 0] = 8.0
    depth = np.concatenate([[0], size])
    for level in range(order + 1):
        below = np.flatnonzero(depth == level + 1)
        own = np.flatnonzero(depth == level)
        for k in range(len(languages)):
            seen = below[n[k, below] > 0]
            at = context[seen]
            # Bits of the same byte after the next shorter context; 8 bits below the empty one.
            lower = bits[k, shorter[seen]] if level else np.full(len(seen), 8.0)
            total = np.bincount(at, n[k, seen], len(depth))
            kinds = np.bincount(at, minlength=len(depth))
            left = np.maximum(1 - np.bincount(at, 2.0**-lower, len(depth)), 1e-12)
            known = own[kinds[own] > 0]
            cost = np.zeros(len(depth))
            cost[known] = -np.log2(kinds[known] / (total[known] + kinds[known]) / left[known])
            escape[k, own] = cost[own] + (escape[k, shorter[own]] if level else 0)
            bits[k, below] = cost[context[below]] + (bits[k, shorter[below]] if level else 8.0)
            bits[k, seen] = -np.log2(n[k, seen] / (total[at] + kinds[at]))
    symbol = bits - escape[:, context]
    symbol[:, 0] = 8.0
    return ContextTrees(languages, order, code, child, symbol.astype(np.float32), escape.astype(np.float32))


def code_lengths(trees: ContextTrees, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each row of ``data``: an array of (languages, rows)."""
    out = np.zeros((len(trees.languages), len(rows) - 1))
    inner = len(trees.child)
    for start in range(0, len(data), PIECE):
        end = min(start + PIECE, len(data))
        first = max(0, start - trees.order - 1)
        codes = trees.code[data[first:end]]
        begins = rows[np.searchsorted(rows, first) : np.searchsorted(rows, end)] - first
        node = trees.child[0, codes]
        longest, before = node.copy(), node.copy()
        for length in range(2, trees.order + 2):
            longer = np.zeros_like(node)
            longer[1:] = trees.child[np.where(node[:-1] < inner, node[:-1], 0), codes[1:]]
            longer[1:][node[:-1] == 0] = 0
            at = begins[begins < len(node)]
            longer[at] = 0
            node = longer
            np.copyto(longest, node, where=node > 0)
            if length <= trees.order:
                np.copyto(before, node, where=node > 0)
        context = np.zeros_like(before)
        context[1:] = before[:-1]
        context[begins] = 0
        longest, context = longest[start - first :], context[start - first :]
        # Rows that overlap this piece, leaving out empty ones.
        low, high = np.searchsorted(rows, start, "right") - 1, np.searchsorted(rows, end)
        here = low + np.flatnonzero(np.minimum(rows[low + 1 : high + 1], end) > np.maximum(rows[low:high], start))
        edges = np.maximum(rows[here], start) - start
        for k in range(len(trees.languages)):
            out[k, here] += np.add.reduceat(trees.symbol_bits[k][longest] + trees.escape_bits[k][context], edges, dtype=np.float64)
    return out


def judge(trees: ContextTrees, text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: number of its language (-1: undetermined), posterior probability, bits a byte."""
    data, rows = text_bytes(text)
    lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not trees.languages:
        return np.full(len(text), -1), np.zeros(len(text)), np.zeros(len(text))
    bits = code_lengths(trees, data, rows)
    best = bits.argmin(0)
    least = bits.min(0)
    score = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(0)
    per_byte = least / np.maximum(np.diff(rows), 1)
    return np.where(lettered, best, -1), np.where(lettered, score, 0.0), np.where(lettered, per_byte, 0.0)


def identify(docs: DataFrame, trees: ContextTrees, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of each whole text: (doc_id, lang_pred, score, bits_per_byte), one row per row of ``docs``.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or where no language was learned. ``score`` is the posterior
    probability of the language among those learned, all equally likely at
    first; equal code lengths go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value.languages, UNDETERMINED])
        for batch in batches:
            best, score, per_byte = judge(shared.value, batch.column("text"))
            named = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), named, pa.array(score), pa.array(per_byte)], ["id", "lang_pred", "score", "bits_per_byte"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, bits_per_byte double").withColumnRenamed("id", doc_id)


def keep_identified(docs: DataFrame, trees: ContextTrees, text: str = "text", max_bits_per_byte: float = 5.0, spare_bits: float = 64.0) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is in a learned language.

    Left out are texts that are null or have no letter, and texts that every
    language codes in more than ``max_bits_per_byte`` bits. Texts may take
    ``spare_bits`` more as a whole, since a few words tell little. An empty table
    gives an empty result.

    Texts of learned languages take about 2 bits a byte, under 4 in 99 of 100
    cases; texts in another language with the same alphabet take 5.5 to 7.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, _, per_byte = judge(shared.value, batch.column(place))
            size = np.maximum(pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(), 1)
            yield batch.filter(pa.array((best >= 0) & (per_byte <= max_bits_per_byte + spare_bits / size)))

    # Plain names on the way, as a name with a dot can't be passed.
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
