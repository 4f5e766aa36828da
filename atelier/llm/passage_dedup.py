"""Removal of long word passages that occur earlier in the corpus, by an FM-index per shard.

Passages that may be repeated are dealt into shards so that equal ones meet.
Each shard indexes its passages and streams them against the index: backward
search finds for each window of words the suffixes that begin with it, and so
where it starts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.common import pieces, ragged, stored, text_bytes
from atelier.llm.fm_index import FMIndex
from atelier.llm.repeats import covered, open_texts, phrase_arrays, repeated_phrases, with_spans
from atelier.llm.shingles import word_hashes, words

#: Windows searched at a time.
SEARCH = 1 << 17


def _word_tokens(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, at = words(data, rows)
    return word_hashes(data, start, end), at


def _passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words under each open phrase, as hashes."""
    for batch in batches:
        data, rows = text_bytes(batch.column("text"))
        ids = batch.column("id").to_numpy()
        row, trigger, at, n = phrase_arrays(batch.column("phrases"))
        for low, high in pieces(rows, 1 << 21):
            here = np.flatnonzero((row >= low) & (row < high))
            hashes, begin = _word_tokens(data[rows[low] : rows[high]], rows[low : high + 1] - rows[low])
            length = n[here] + window - 1
            held = hashes[ragged(begin[row[here] - low] + at[here], length)].view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            columns = [pa.array(x) for x in (trigger[here], ids[row[here]], at[here])]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, held)], ["trigger", "doc", "at", "words"])


def _later(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Windows of a shard's passages that also start earlier."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    doc, at = (np.concatenate([b.column(k).to_numpy() for b in held]) for k in (1, 2))
    hashes = np.concatenate([b.column(3).flatten().to_numpy() for b in held])
    length = np.concatenate([np.diff(b.column(3).offsets.to_numpy()) for b in held])
    # Passages in corpus order, each with a separator behind it: text order is then corpus order.
    order = np.lexsort((at, doc))
    begin = np.cumsum(length) - length
    doc, at, length, source = doc[order], at[order], length[order], ragged(begin[order], length[order])
    place = np.cumsum(length + 1) - length - 1
    text = np.zeros(int((length + 1).sum()), np.int64)
    text[ragged(place, length)] = np.unique(hashes[source], return_inverse=True)[1] + 1
    index = FMIndex(text, window)

    windows = length - window + 1
    starts, passage = ragged(place, windows), np.repeat(np.arange(len(doc)), windows)
    low = np.empty(len(starts), np.int64)
    high = np.empty(len(starts), np.int64)
    for k in range(0, len(starts), SEARCH):
        part = slice(k, k + SEARCH)
        low[part], high[part] = index.search(text[starts[part, None] + np.arange(window)])
    # Intervals of equally long patterns are equal or apart, so all together hold each suffix once at most.
    first, which = np.unique(low, return_index=True)
    size = high[which] - first
    earliest = np.minimum.reduceat(index.suffixes[ragged(first, size)], np.cumsum(size) - size)
    later = np.flatnonzero(earliest[np.searchsorted(first, low)] < starts)
    found = at[passage[later]] + starts[later] - place[passage[later]]
    yield pa.RecordBatch.from_arrays([pa.array(doc[passage[later]]), pa.array(found), pa.array(np.ones(len(later), np.int64))], ["doc", "at", "n"])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20, run: int = 7) -> DataFrame:
    """What is left of each text without its repeated passages: (doc_id, n_words, n_removed, kept).

    Removes each word covered by a window of ``window`` words that also starts
    earlier, in a document with a smaller id or before it in the same one.
    Windows may overlap, never cross documents, and are looked for in the input,
    not in what is left. ``kept`` has the other words, joined by one space. Ids
    are whole numbers; a null text has no words, and a row without an id loses
    none. Later copies of a passage between equal words are settled before the
    index is built, which so holds each such passage once.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    phrases = repeated_phrases(source, _word_tokens, window, run)
    passages = open_texts(source, phrases).mapInArrow(lambda b: _passages(b, window), "trigger long, doc long, at long, words array<long>")
    single = stored(passages.repartition("trigger").mapInArrow(lambda b: _later(b, window), "doc long, at long, n long"), "passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = text_bytes(batch.column("text"))
            spans = batch.column("spans")
            offsets = spans.offsets.to_numpy() - spans.offsets[0].as_py()
            at, n = (f.to_numpy() for f in spans.flatten().flatten())
            total, removed, kept = [], [], []
            for i in range(batch.num_rows):
                own = data[rows[i] : rows[i + 1]]
                start, end, _ = words(own, np.array([0, len(own)]))
                gone = covered(len(start), at[offsets[i] : offsets[i + 1]], n[offsets[i] : offsets[i + 1]], window)
                whole, left = own.tobytes(), np.flatnonzero(~gone)
                total.append(len(start))
                removed.append(len(start) - len(left))
                kept.append(b" ".join([whole[a:b] for a, b in zip(start[left].tolist(), end[left].tolist())]))
            columns = [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_words", "n_removed", "kept"])

    left = with_spans(source, phrases.where("state = 1"), single).mapInArrow(cut, "id long, n_words long, n_removed long, kept string")
    return left.withColumnRenamed("id", doc_id)
