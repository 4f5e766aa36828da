"""Quality rules in a cascade that stops at the first failure.

A document that fails one rule needs no other. So the rules that reject many
documents for little work come first: each rule's time and the share that it
rejects are measured on a sample, and rules are tried by rejections per second.
The order changes the work, never which documents pass.
"""

from __future__ import annotations

import copy
import string
import time
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.common import word_lists

SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
MARKS = (string.digits + string.punctuation).encode()
#: Length of the word windows that are looked for more than once in a text.
WINDOW = 5
_SPACED = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class Text:
    """One text, with measures that are taken when a rule first asks for them."""

    def __init__(self, value: str | None):
        self.value = value or ""

    @cached_property
    def data(self) -> bytes:
        return self.value.encode()

    @cached_property
    def word_hashes(self) -> np.ndarray:
        parts = [np.fromiter(map(hash, words), np.int64, len(words)) for words in word_lists(self.data.translate(_SPACED))]
        return np.concatenate(parts).view(np.uint64) if parts else np.empty(0, np.uint64)

    @cached_property
    def n_words(self) -> int:
        return len(self.word_hashes)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.value) - sum(map(self.data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return self._lines[0]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that are equal to an earlier one."""
        return self._lines[0] - self._lines[1]

    @cached_property
    def _lines(self) -> tuple[int, int]:
        filled = [line for line in self.data.split(b"\n") if line and not line.isspace()]
        return len(filled), len(set(filled))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of five words that occur twice or more, the first time included."""
        count = self.n_words - WINDOW + 1
        if count < 2:
            return 0
        windows = np.zeros(count, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + self.word_hashes[k : k + count]
        order = np.argsort(windows)
        equal = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
        repeated, covered = np.zeros(count, bool), np.zeros(self.n_words, bool)
        repeated[order[equal]] = repeated[order[equal + 1]] = True
        for k in range(WINDOW):
            covered[k : k + count] |= repeated
        return int(covered.sum())

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the one before them."""
        return int((self.word_hashes[1:] == self.word_hashes[:-1]).sum())

    @cached_property
    def n_capitals(self) -> int:
        """Letters A to Z."""
        return len(self.data) - len(self.data.translate(None, CAPITALS))

    @cached_property
    def n_marks(self) -> int:
        """ASCII digits and punctuation."""
        return len(self.data) - len(self.data.translate(None, MARKS))


Rule = Callable[[Text], bool]

#: Measures that a report gives for every document, whatever rule it fails.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each rule tells whether a text fails it.
RULES: Mapping[str, Rule] = {
    "few words": lambda t: t.n_words < 10,
    "repeated windows": lambda t: 100 * t.n_repeat_words > 20 * t.n_words,
    "repeated lines": lambda t: 100 * t.n_dup_lines > 50 * t.n_lines,
    "stutter": lambda t: 100 * t.n_stutters > 20 * t.n_words,
    "symbols": lambda t: 100 * t.n_symbols > 10 * t.n_words,
    "word length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    "capitals": lambda t: 100 * t.n_capitals > 30 * t.word_chars,
    "marks": lambda t: 100 * t.n_marks > 50 * t.word_chars,
}


def cascade_order(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: tuple[str, ...] = (),
    sample_rows: int = 2000,
    text: str = "text",
) -> list[str]:
    """Names of ``rules`` by rejections per second, highest first, as measured on about ``sample_rows`` rows.

    Each rule is timed on its own; what it needs of ``measures`` counts as
    known. Times vary, so the order can differ between runs.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = dict.fromkeys(rules, 0), dict.fromkeys(rules, 0)
        for batch in batches:
            for value in batch.column(0):
                known = Text(value.as_py())
                for name in measures:
                    getattr(known, name)
                for name, fails in rules.items():
                    fresh, start = copy.copy(known), time.perf_counter_ns()
                    rejected[name] += bool(fails(fresh))
                    spent[name] += time.perf_counter_ns() - start
        yield pa.RecordBatch.from_pydict({"rule": list(rules), "spent": list(spent.values()), "rejected": list(rejected.values())})

    sample = docs.select(text).sample(share, seed=1) if share < 1 else docs.select(text)
    timed = sample.mapInArrow(run, "rule string, spent long, rejected long").groupBy("rule").agg(F.sum("spent").alias("spent"), F.sum("rejected").alias("rejected"))
    worth = {r.rule: (r.rejected / max(1, r.spent), -r.spent) for r in timed.collect()}
    return sorted(rules, key=lambda name: worth.get(name, (0, 0)), reverse=True)


def judge(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: tuple[str, ...] = MEASURES,
    sample_rows: int = 2000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The first rule that each row of ``docs`` fails: (doc_id, the ``measures``, failed_rule).

    ``failed_rule`` is null for a text that passes all rules. Of several rules
    that a text fails, it names the one tried first, which can differ between
    runs; whether it is null cannot. Measures are taken of every text; without
    any, a rejected text costs only the rules up to its first failure. A null
    text counts as empty. Repeated rows are judged each, rows without an id
    too. Other columns are not read. An empty table gives an empty result.
    """
    order = cascade_order(docs, rules, measures, sample_rows, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, failed = {name: [] for name in measures}, []
            for value in batch.column("text"):
                read = Text(value.as_py())
                for name in measures:
                    taken[name].append(getattr(read, name))
                failed.append(next((name for name in order if rules[name](read)), None))
            columns = [batch.column("id"), *(pa.array(taken[name], pa.int64()) for name in measures), pa.array(failed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", *measures, "failed_rule"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = ", ".join([f"id {kind}", *(f"{name} long" for name in measures), "failed_rule string"])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", doc_id)
