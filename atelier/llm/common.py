"""Shared helpers: reading documents, storing intermediate results, and byte access to Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from atelier.session import materialize

#: A word is a maximal run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    Cuts the lineage on storage that outlives an executor. The write's shuffle
    files are deleted as soon as it ends, so passes do not add up on disk.
    """
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        return materialize(df, name)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column as one array, and the offsets of its rows (nulls are empty)."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    large = column.cast(pa.large_string())
    if len(large) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = large.buffers()
    rows = np.frombuffer(offsets, np.int64)[large.offset : large.offset + len(large) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return every[rows[0] : rows[-1]], rows - rows[0]


def pieces(rows: np.ndarray, limit: int = 1 << 22) -> list[tuple[int, int]]:
    """Runs of rows (first, one past the last) of at most about ``limit`` bytes, or of one longer row."""
    if len(rows) < 2:
        return []
    turn = np.flatnonzero(np.diff(rows[1:] // limit)) + 1
    cuts = np.unique(np.concatenate([[0], turn, [len(rows) - 1]]))
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start[0] .. start[0] + length[0] - 1, start[1] .. and so on, in one array."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


def word_lists(data: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of ``data``, which are separated by spaces, in lists of about ``size`` bytes."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
