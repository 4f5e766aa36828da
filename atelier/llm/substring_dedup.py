"""Removal of long byte strings that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.common import pieces, ragged, stored, text_bytes
from atelier.llm.repeats import Rolling, covered, open_texts, phrase_arrays, repeated_phrases, with_spans
from atelier.llm.shingles import mixed

_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _byte_tokens(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _VALUES[data], rows


def _suffixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes and places of all windows of open phrases."""
    for batch in batches:
        data, rows = text_bytes(batch.column("text"))
        ids = batch.column("id").to_numpy()
        row, _, at, n = phrase_arrays(batch.column("phrases"))
        for low, high in pieces(rows, 1 << 21):
            here = (row >= low) & (row < high)
            tokens = _VALUES[data[rows[low] : rows[high]]]
            starts = ragged(rows[row[here]] - rows[low] + at[here], n[here])
            doc = np.repeat(row[here], n[here])
            columns = [Rolling(tokens, kind).of(starts, window).view(np.int64) for kind in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, ids[doc], starts + rows[low] - rows[doc])], ["a", "b", "doc", "at"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In suffix order by hash, all windows but the first of each group of equal ones."""
    held = list(batches)
    if held:
        a, b, doc, at = (np.concatenate([x.column(k).to_numpy() for x in held]) for k in range(4))
        order = np.lexsort((at, doc, b, a))
        later = order[1:][(a[order[1:]] == a[order[:-1]]) & (b[order[1:]] == b[order[:-1]])]
        yield pa.RecordBatch.from_arrays([pa.array(doc[later]), pa.array(at[later]), pa.array(np.ones(len(later), np.int64))], ["doc", "at", "n"])


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 100, run: int = 36) -> DataFrame:
    """What is left of each text without its repeated strings: (doc_id, n_bytes, n_removed, n_spans, kept).

    Removes each byte covered by a string of ``window`` bytes that also starts
    earlier, in a document with a smaller id or before it in the same one.
    Strings may overlap, never cross documents, and are looked for in the input,
    not in what is left. ``kept`` is binary, as a cut may fall inside a
    character; ``n_spans`` counts the removed stretches. Ids are whole numbers;
    a null text is empty, and a row without an id stays as it is.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    phrases = repeated_phrases(source, _byte_tokens, window, run)
    suffixes = open_texts(source, phrases).mapInArrow(lambda b: _suffixes(b, window), "a long, b long, doc long, at long")
    single = stored(suffixes.repartition("a").mapInArrow(_later, "doc long, at long, n long"), "suffixes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = text_bytes(batch.column("text"))
            spans = batch.column("spans")
            offsets = spans.offsets.to_numpy()
            at, n = (f.to_numpy() for f in spans.flatten().flatten())
            offsets = offsets - offsets[0]
            out = []
            for i in range(batch.num_rows):
                own = data[rows[i] : rows[i + 1]]
                gone = covered(len(own), at[offsets[i] : offsets[i + 1]], n[offsets[i] : offsets[i + 1]], window)
                starts = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
                out.append((len(own), int(gone.sum()), starts, own[~gone].tobytes()))
            sizes, removed, runs, kept = zip(*out) if out else ((), (), (), ())
            columns = [pa.array(x, pa.int64()) for x in (sizes, removed, runs)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    left = with_spans(source, phrases.where("state = 1"), single).mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.withColumnRenamed("id", doc_id)
