"""Repeated passages by prefix-free parsing, for texts seen as sequences of numbers.

Every window of ``window`` tokens has a trigger: the smallest of the rolling
hashes of its runs of ``run`` tokens. Triggers depend on content alone, so equal
windows have equal triggers at equal places. A phrase is the stretch of text
under the consecutive windows that share a trigger. The parse of a document is
its list of phrases, and the dictionary holds each distinct phrase once, with
the place where it starts first.

All windows of a later copy of a phrase are repeats. In the dictionary, only
phrases with the same trigger can have a window in common, and most have a
trigger of their own. So what is left to compare are the windows of first
copies whose trigger is also in another phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.common import pieces, ragged, stored, text_bytes
from atelier.llm.shingles import mixed

_PLACE = np.uint64((1 << 31) - 1)
#: Odd numbers with their inverses modulo 2^64, for two independent rolling hashes.
_BASES = [(b, np.uint64(pow(int(b), -1, 1 << 64))) for b in (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))]
PENDING, REPEATED, OPEN = 0, 1, 2

#: Turns bytes and offsets of rows into tokens (64-bit numbers) and offsets of rows.
Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Rolling:
    """Hashes of any stretch of a sequence in constant time, from sums over its beginnings."""

    def __init__(self, tokens: np.ndarray, kind: int = 0):
        base, inverse = _BASES[kind]
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * np.cumprod(np.full(len(tokens), base)), out=self.sums[1:])
        self.scale = np.cumprod(np.full(len(tokens) + 1, inverse))

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[start + length] - self.sums[start]) * self.scale[start])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[: len(values) - step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _phrases(tokens: np.ndarray, rows: np.ndarray, window: int, run: int) -> tuple[np.ndarray, ...]:
    """Trigger, identity, row, first window and number of windows of each phrase."""
    count = np.maximum(np.diff(rows) - window + 1, 0)
    starts = ragged(rows[:-1], count)
    if not len(starts):
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    rolling = Rolling(tokens)
    runs = rolling.of(np.arange(len(tokens) - run + 1), run)
    ranked = (runs & ~_PLACE) | (_PLACE - np.arange(len(runs), dtype=np.uint64))
    trigger = (_PLACE - (_sliding_least(ranked, window - run + 1)[starts] & _PLACE)).astype(np.int64)
    row = np.repeat(np.arange(len(count)), count)
    first = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (row[1:] != row[:-1])]))
    n = np.diff(np.append(first, len(starts)))
    at, trigger = starts[first], trigger[first]
    identity = mixed(rolling.of(at, n - 1 + window) + mixed((trigger - at).astype(np.uint64) << np.uint64(32) | n.astype(np.uint64)))
    return runs[trigger], identity, row[first], at - rows[row[first]], n


def _judged(key: np.ndarray, phrase: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State of each phrase as far as those given tell, and its number among the distinct ones with its trigger."""
    order = np.lexsort((at, doc, phrase, key))
    k, p = key[order], phrase[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])
    new_phrase = new_key | np.concatenate([[True], p[1:] != p[:-1]])
    kind = np.cumsum(new_phrase)
    begins = np.flatnonzero(new_key)
    kinds = np.diff(np.append(kind[begins], kind[-1] + 1))
    group = np.cumsum(new_key) - 1
    state, number = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    state[order] = np.where(~new_phrase, REPEATED, np.where(kinds[group] > 1, OPEN, PENDING))
    number[order] = kind - kind[begins][group]
    return state, number


def _table(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    held = list(batches)
    return {n: np.concatenate([b.column(n).to_numpy() for b in held]) for n in held[0].schema.names} if held else {}


def repeated_phrases(docs: DataFrame, tokens: Tokens, window: int, run: int) -> DataFrame:
    """Phrases with repeated windows: (trigger, doc, at, n, state), from ``docs`` (id, text) with whole numbers as ids.

    The phrase has ``n`` windows from token ``at`` on. State ``REPEATED``: all
    of them also start earlier. State ``OPEN``: another phrase has the same
    trigger, so each window has to be looked up.

    What a task can tell from its own documents doesn't go to the trigger's
    task: later copies are settled, and of many phrases with one trigger two
    stand for all. So a passage in a third of all documents burdens no task.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = text_bytes(batch.column("text"))
            ids = batch.column("id").to_numpy()
            for low, high in pieces(rows, 1 << 21):
                key, phrase, row, at, n = _phrases(*tokens(data[rows[low] : rows[high]], rows[low : high + 1] - rows[low]), window, run)
                if not len(key):
                    continue
                doc = ids[low:high][row]
                state, number = _judged(key, phrase, doc, at)
                state[(state == OPEN) & (number < 2)] = PENDING
                route = np.where(state == PENDING, key, mixed(phrase + at.astype(np.uint64)))
                columns = [x.view(np.int64) for x in (route, key, phrase, doc, at << 18 | n << 2 | state)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["route", "trigger", "phrase", "doc", "place"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _table(batches)
        if not rows:
            return
        state, at = rows["place"] & 3, rows["place"] >> 18
        open_ones = np.flatnonzero(state == PENDING)
        if len(open_ones):
            state[open_ones] = _judged(*(x[open_ones] for x in (rows["trigger"], rows["phrase"], rows["doc"], at)))[0]
        keep = state != PENDING
        columns = [x[keep] for x in (rows["trigger"], rows["doc"], at, rows["place"] >> 2 & 0xFFFF, state)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["trigger", "doc", "at", "n", "state"])

    parsed = docs.where("id is not null").mapInArrow(parse, "route long, trigger long, phrase long, doc long, place long")
    return stored(parsed.repartition("route").mapInArrow(settle, "trigger long, doc long, at long, n long, state long"), "phrases")


def open_texts(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Documents with open phrases: (id, text, phrases), the phrases as structs of trigger, at and n."""
    listed = phrases.where(F.col("state") == OPEN).groupBy("doc").agg(F.collect_list(F.struct("trigger", "at", "n")).alias("phrases"))
    return docs.join(listed, docs["id"] == listed["doc"]).select("id", "text", "phrases")


def phrase_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, trigger, place and number of windows of each phrase in a column of ``open_texts``."""
    rows = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
    fields = column.flatten().flatten()
    return rows, *(f.to_numpy() for f in fields)


def with_spans(docs: DataFrame, *repeated: DataFrame) -> DataFrame:
    """``docs`` (id, text) with all repeated windows of each: (id, text, spans), the spans as structs of at and n, or null."""
    every = repeated[0].select("doc", "at", "n")
    for more in repeated[1:]:
        every = every.unionByName(more.select("doc", "at", "n"))
    listed = every.groupBy("doc").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    return docs.join(listed, docs["id"] == listed["doc"], "left").select("id", "text", "spans")


def covered(length: int, at: np.ndarray, n: np.ndarray, window: int) -> np.ndarray:
    """Which of ``length`` tokens lie in one of the windows that start at ``at`` and the ``n`` - 1 next tokens."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + n - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0
