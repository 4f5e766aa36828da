"""Exact histogram of encoded document lengths, and what it answers for every context limit."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the byte-pair vocabularies in rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space so long that the splitter would run out of stack on it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def n_tokens(encoding, text: str) -> int:
    """Length of ``text`` in tokens.

    Long runs of white space are cut out first, as the pattern would: the last
    character of a run goes with what follows, the rest is a piece of its own.
    """
    total, start = 0, 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        total += len(encoding.encode_ordinary(text[start : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte-pair ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def length_histogram(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Number of documents of each length in tokens: (n_tokens, documents).

    Every row counts; a null or empty text has 0 tokens. An empty table gives an
    empty result. ``vocabulary`` is a
    rank file that only the caller's machine needs to hold; by default it is
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        counts: dict[int, int] = {}
        for batch in batches:
            for value in batch.column(0):
                n = n_tokens(encoding, value.as_py() or "")
                counts[n] = counts.get(n, 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.fromiter(counts.keys(), np.int64)), pa.array(np.fromiter(counts.values(), np.int64))], ["n_tokens", "documents"]
        )

    return docs.select(text).mapInArrow(run, "n_tokens long, documents long").groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length in the histogram means as a context limit, shortest first.

    Per ``n_tokens``: ``documents`` and ``tokens`` of exactly this length;
    ``documents_reaching`` and ``tokens_reaching``, the sums over this length and
    all longer ones; ``truncated_tokens``, the corpus total when every document
    is cut to this length; ``quantile``, the share of documents no longer than
    this. A limit between two lengths truncates to the total at the lower one
    plus (limit - lower) times ``documents_reaching`` at the upper one.

    The sums run over one row per distinct length, not over documents.
    """
    longest_first = Window.orderBy(F.desc("n_tokens"))
    everything = Window.partitionBy()
    sums = histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents")).withColumns(
        {
            "documents_reaching": F.sum("documents").over(longest_first),
            "tokens_reaching": F.sum("tokens").over(longest_first),
            "all_documents": F.sum("documents").over(everything),
            "all_tokens": F.sum("tokens").over(everything),
        }
    )
    shorter = F.col("all_tokens") - F.col("tokens_reaching")
    return sums.select(
        "n_tokens",
        "documents",
        "tokens",
        "documents_reaching",
        "tokens_reaching",
        (shorter + F.col("n_tokens") * F.col("documents_reaching")).alias("truncated_tokens"),
        ((F.col("all_documents") - F.col("documents_reaching") + F.col("documents")) / F.col("all_documents")).alias("quantile"),
    ).orderBy("n_tokens")
