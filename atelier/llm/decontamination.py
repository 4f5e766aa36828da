"""Benchmark items in documents, found under edits by embedding edit distance into Hamming distance.

A random walk copies the words of a window into a longer string: at each step it
writes the current word and moves on, or stays, as a random function of step
and word says. Two windows at a small edit distance fall into step again after
each edit, so their strings differ in few places, and a few places drawn at
random are often all equal. Windows whose drawn places agree with an item's in
one of many repeats are candidates, and an exact edit distance decides. As edits
add up along a walk, a long item is represented by several short windows, each of
which leads to the comparison of the whole item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.common import pieces, text_bytes
from atelier.llm.shingles import lower_ascii, mixed, word_hashes, words

#: Digits, letters, and all bytes of characters outside ASCII.
_LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
#: Places drawn from a walk's string for one key.
PLACES = 3
#: Keys of each walk: drawing again costs less than walking again.
DRAWS = 3
#: Windows are no longer than this: walks drift apart as edits add up.
LONGEST = 32
#: Windows that stand for one item, at most.
MOST_WINDOWS = 8
#: Chance for each window length that one more walk proposes a copy with edits in one word of ten (rounded up), as an
#: average over the walks that it takes to find 99 copies of 100. Measured on 1,500 random texts a length with words
#: deleted, which is harder to find than replaced or inserted ones.
MEET = {4: 0.32, 8: 0.49, 16: 0.35, 32: 0.29}


@dataclass(frozen=True)
class Items:
    """A block of benchmark items as word numbers, and their keys for each window length."""

    ids: list
    vocabulary: np.ndarray
    texts: list[np.ndarray]
    recall: float
    edits: float
    #: For each window length: keys sorted, the item of each, and the window's first word in it.
    keys: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    #: Items too short for an edit, which are looked for word for word, by their word numbers.
    short: dict[int, dict[bytes, list[int]]]


def _walk(text: np.ndarray, starts: np.ndarray, length: int, repeat: int, kinds: int) -> np.ndarray:
    """Keys of the windows of ``length`` words, a row for each draw: hashes of the places drawn from each walk."""
    random = np.random.default_rng([length, repeat])
    moves = random.integers(0, 2, (2 * length, 1 << 12), np.uint8)
    # Places apart from each other: neighbours often hold the same word, and many windows share that.
    gap = length // 4
    room = 2 * length - (PLACES - 1) * (gap - 1)
    drawn = [set((np.sort(random.choice(room, PLACES, replace=False)) + np.arange(PLACES) * (gap - 1)).tolist()) for _ in range(DRAWS)]
    folded = (text & 0xFFF).astype(np.uint16)
    at = starts.copy()
    end = at + length
    keys = np.empty((DRAWS, len(starts)), np.uint64)
    keys[:] = (repeat * DRAWS + np.arange(DRAWS, dtype=np.uint64))[:, None]
    for step in range(max(map(max, drawn)) + 1):
        # A walk can only have left its window after as many steps as the window has words.
        inside = np.minimum(at, end - 1) if step >= length else at
        readers = [draw for draw, places in enumerate(drawn) if step in places]
        if readers:
            word = (text.take(inside) if step < length else np.where(at < end, text.take(inside), kinds)).astype(np.uint64)
            for draw in readers:
                keys[draw] = mixed(keys[draw] * np.uint64(31) + word)
        at += moves[step].take(folded.take(inside))
    return keys


def _marks(found: np.ndarray) -> np.ndarray:
    """Which of 65,536 values the low bits of ``found`` take, to pass over most other numbers without a search."""
    marks = np.zeros(1 << 16, bool)
    marks[found & found.dtype.type(0xFFFF)] = True
    return marks


def _pairs(text: np.ndarray) -> np.ndarray:
    """A 16-bit number for each two neighbouring words."""
    return (text[:-1] * 40503 + text[1:]) & 0xFFFF


def prepare(items: list[tuple], edits: float, recall: float) -> Items:
    """Word numbers of ``items`` (id, text) that have words, with keys for those long enough to be edited."""
    data, rows = text_bytes(pa.array([text for _, text in items], pa.string()))
    data = lower_ascii(data)
    start, end, at = words(data, rows, _LETTERS)
    hashes = word_hashes(data, start, end)
    vocabulary = np.unique(hashes)
    number = np.searchsorted(vocabulary, hashes)
    worded = [i for i in range(len(items)) if at[i + 1] > at[i]]
    texts = [number[at[i] : at[i + 1]] for i in worded]
    short: dict[int, dict[bytes, list[int]]] = {}
    for i, t in enumerate(texts):
        if math.floor(len(t) * edits) == 0:
            short.setdefault(len(t), {}).setdefault(t.astype(np.int64).tobytes(), []).append(i)
    long = [(i, t) for i, t in enumerate(texts) if math.floor(len(t) * edits) > 0]
    keys = {}
    for length in sorted({_window(len(t)) for _, t in long}):
        windows = [(i, first) for i, t in long if _window(len(t)) == length for first in _spread(len(t), length)]
        members, firsts = np.array(windows).T
        joined = np.concatenate([texts[i][first : first + length] for i, first in windows])
        repeats = _repeats(length, recall)
        found = np.concatenate([_walk(joined, np.arange(len(windows)) * length, length, r, len(vocabulary)).ravel() for r in range(repeats)])
        order = np.argsort(found, kind="stable")
        keys[length] = found[order], np.tile(members, repeats * DRAWS)[order], np.tile(firsts, repeats * DRAWS)[order]
    return Items([items[i][0] for i in worded], vocabulary, texts, recall, edits, keys, short)


def _window(n: int) -> int:
    """Length of the windows that stand for an item of ``n`` words: the next lower power of two, 32 at most."""
    return min(LONGEST, 1 << (n.bit_length() - 1))


def _spread(n: int, length: int) -> list[int]:
    """First words of the windows that stand for an item of ``n`` words, from its start to its end."""
    return sorted({int(x) for x in np.linspace(0, n - length, min(MOST_WINDOWS, -(-n // length)))})


def _repeats(length: int, recall: float) -> int:
    """Walks after which one window of ``length`` words has proposed an edited copy with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - MEET[max(length, min(MEET))]))


def nearest(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and that part's first word and end.

    Gives up with some number above ``most`` once it is certain that more are needed.
    """
    steps = np.arange(len(text) + 1)
    cost, begin = np.zeros(len(text) + 1, np.int64), steps.copy()
    for word in item:
        down = cost + 1
        across = cost[:-1] + (text != word)
        better = across < down[1:]
        value, origin = down.copy(), begin.copy()
        value[1:][better], origin[1:][better] = across[better], begin[:-1][better]
        # Skipping words of the text costs one each: carry the best value along.
        level = value - steps
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, steps, 0))
        cost, begin = lowest + steps, origin[source]
        if cost.min() > most:
            break
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def _leaks(items: Items, data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, first byte, end byte, edits) of each item found in ``data``."""
    data = lower_ascii(data)
    start, end, at = words(data, rows, _LETTERS)
    hashes = word_hashes(data, start, end)
    kinds = len(items.vocabulary)
    place = np.minimum(np.searchsorted(items.vocabulary, hashes), kinds - 1)
    text = np.where(items.vocabulary[place] == hashes, place, kinds)
    known = np.concatenate([[0], np.cumsum(text < kinds)])
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    for length, wanted in items.short.items():
        starts = np.arange(max(0, len(text) - length + 1))
        starts = starts[(known[starts + length] - known[starts] == length) & (row[starts] == row[starts + length - 1])] if len(starts) else starts
        opening = np.zeros(kinds + 1, bool)
        opening[[items.texts[members[0]][0] for members in wanted.values()]] = True
        for first in starts[opening[text[starts]]].tolist():
            doc = int(row[first])
            for item in wanted.get(text[first : first + length].astype(np.int64).tobytes(), ()):
                yield doc, item, int(start[first] - rows[doc]), int(end[first + length - 1] - rows[doc]), 0
    #: Last window that proposes a place, by item, document and the word where the item would start.
    candidates: dict[tuple[int, int, int], int] = {}
    for length, (keys, members, firsts) in items.keys.items():
        starts = np.arange(max(0, len(text) - length + 1))
        # A copy with few enough edits has few words that no item has, and stays in its document.
        enough = known[starts + length] - known[starts] >= length - math.floor(2 * length * items.edits)
        starts = starts[enough & (row[starts] == row[starts + length - 1])] if len(starts) else starts
        marks = _marks(keys)
        for repeat in range(_repeats(length, items.recall) if len(starts) else 0):
            for found in _walk(text, starts, length, repeat, kinds):
                likely = np.flatnonzero(marks[found & np.uint64(0xFFFF)])
                lows, highs = (np.searchsorted(keys, found[likely], side) for side in ("left", "right"))
                for i in np.flatnonzero(lows < highs):
                    at_word = int(starts[likely[i]])
                    for m, first in zip(members[lows[i] : highs[i]].tolist(), firsts[lows[i] : highs[i]].tolist()):
                        place = m, int(row[at_word]), at_word - first
                        candidates[place] = max(at_word, candidates.get(place, 0))
    covered, own, pairs = (-1, 0), -1, _pairs(text)
    for (item, doc, first), last in sorted(candidates.items()):
        free = covered[1] if covered[0] == item else 0
        if last < free:
            continue
        wanted = items.texts[item]
        if item != own:
            marked, own = _marks(_pairs(wanted)), item
        most = math.floor(len(wanted) * items.edits)
        low, high = max(int(at[doc]), free, first - 2 * most), min(int(at[doc + 1]), first + len(wanted) + 2 * most)
        # An edit breaks two pairs of neighbouring words at most; all others must be there.
        if np.count_nonzero(marked[pairs[low : high - 1]]) < len(wanted) - 1 - 2 * most:
            continue
        edits, begin, stop = nearest(wanted, text[low:high], most)
        if 0 < edits <= most:
            # Walks that meet late propose a start some words off, which can cut off an end of the place.
            low, high = max(int(at[doc]), free, low + begin - 2 * most), min(int(at[doc + 1]), low + stop + 2 * most)
            edits, begin, stop = nearest(wanted, text[low:high], most)
        if edits <= most:
            covered = item, low + stop
            yield doc, item, int(start[low + begin] - rows[doc]), int(end[low + stop - 1] - rows[doc]), edits


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edits: float = 0.15,
    recall: float = 0.99,
    block: int = 20_000,
) -> DataFrame:
    """Benchmark items in documents: (doc_id, item_id, first_byte, end_byte, edits, item_words), one row per place.

    Words are compared without punctuation or the case of A to Z. A place counts
    if ``edits`` times the item's words, rounded down, or fewer insertions,
    deletions and replacements of words turn the item into it. ``recall`` is the
    chance to propose a copy with an edit in every tenth word; exact copies are
    always found. Null texts and items without a word hold nothing. Every text is
    searched whole, once for each ``block`` of items; only a block is sent to
    the executors at a time.
    """
    kinds = docs.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    names = ["doc_id", "item_id", "first_byte", "end_byte", "edits", "item_words"]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_byte long, end_byte long, edits int, item_words int"
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    wanted = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    parts = max(1, -(-wanted.count() // block))

    def search(number: int) -> DataFrame:
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == number).orderBy("id", "text").collect()
        items = docs.sparkSession.sparkContext.broadcast(prepare([tuple(r) for r in rows], edits, recall))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = items.value
            for batch in batches if known.texts else ():
                data, rows = text_bytes(batch.column("text"))
                for low, high in pieces(rows, 1 << 20):
                    found = list(_leaks(known, data[rows[low] : rows[high]], rows[low : high + 1] - rows[low]))
                    ids = batch.column("id").take(pa.array([low + f[0] for f in found], pa.int64()))
                    columns = [ids, pa.array([known.ids[f[1]] for f in found]), *[pa.array([f[k] for f in found], pa.int64()) for k in (2, 3)]]
                    columns += [pa.array([f[4] for f in found], pa.int32()), pa.array([len(known.texts[f[1]]) for f in found], pa.int32())]
                    if found:
                        yield pa.RecordBatch.from_arrays(columns, names)

        return source.mapInArrow(run, schema)

    result = search(0)
    for number in range(1, parts):
        result = result.unionByName(search(number))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", least_words: int = 8, **options) -> DataFrame:
    """``docs``, all columns unchanged, without the documents that hold a benchmark item of ``least_words`` words or more.

    Shorter phrases occur by themselves, so they don't tell that a document holds the benchmark.
    """
    leaks = find_leaks(docs, benchmark, doc_id, **options).where(F.col("item_words") >= least_words)
    leaking = leaks.select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaking, docs[doc_id] == leaking["leaking"], "left_anti")
