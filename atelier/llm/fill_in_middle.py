"""Documents rearranged for training a model to fill in their middle.

A text is cut in three at two places that the hash of its id decides, and the
parts are put in another order behind marks. Cuts are known in bytes or in code
points, and each is needed in both. ASCII text needs no table for that: the two
differ only by the extra bytes of multibyte characters, so an index of these
characters alone, searched by bisection, converts either into the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.common import pieces, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class CharacterIndex:
    """Converts between byte and code-point positions of UTF-8 data.

    Holds the position of each multibyte character and the bytes beyond one a
    character that have come up before it; plain ASCII takes no memory.
    """

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.bytes, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        return at + self.excess[np.searchsorted(self.characters, at)]


def _line_ends(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End of every line in ``data``, and the offsets of rows in the list of lines."""
    ends = np.flatnonzero(data == 10) + 1
    filled = rows[1:][np.diff(rows) > 0]
    ends = np.union1d(ends, filled)
    return ends, np.searchsorted(ends, rows, "right")


def _rearranged(batches: Iterator[pa.RecordBatch], unit: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        every, offsets = text_bytes(batch.column("text"))
        for low, high in pieces(offsets):
            part = batch.slice(low, high - low)
            data, rows = every[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            index = CharacterIndex(data)
            if unit == "line":
                ends, first = _line_ends(data, rows)
                starts = np.concatenate([[0], ends])
            else:
                first = index.to_characters(rows)
            count = np.diff(first)
            draws = np.sort([part.column(c).to_numpy() % (count + 1) for c in ("h1", "h2")], axis=0)
            # A row's first unit starts where the row does, also after rows without text.
            left, right = (starts[first[:-1] + k] if unit == "line" else index.to_bytes(first[:-1] + k) for k in draws)
            at = index.to_characters(np.array([rows[:-1], left, right]))
            forms = part.column("form").to_pylist()
            outputs = []
            for form, a, b, c, d in zip(forms, rows[:-1].tolist(), left.tolist(), right.tolist(), rows[1:].tolist()):
                prefix, middle, suffix = (data[i:j].tobytes() for i, j in ((a, b), (b, c), (c, d)))
                if form == "plain":
                    outputs.append(prefix + middle + suffix)
                elif form == "psm":
                    outputs.append(b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle]))
                else:
                    outputs.append(b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle]))
            plain = np.array([form == "plain" for form in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(count.astype(np.int64)),
                    part.column("form"),
                    pa.array((at[1] - at[0]).astype(np.int64), mask=plain),
                    pa.array((at[2] - at[1]).astype(np.int64), mask=plain),
                    pa.array(outputs, pa.string()),
                ],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    percent: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each row of ``docs`` rearranged: (doc_id, n, form, prefix_chars, middle_chars, output).

    A text has ``n`` units, lines with their line feed or code points
    (``unit`` is "line" or "character"), and is cut between units. ``form`` is
    "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle; in
    ``suffix_first`` percent of cases) or "plain", where the text stays as it
    is: when it is empty or null, holds one of the marks, or is not among the
    ``percent`` that are rearranged. Parts can be empty. Lengths are in code
    points, null for plain texts. Cuts and form follow from id and seed alone,
    so rows with equal ids and texts, and those without an id, get the same
    ones. Other columns are not read. An empty table gives an empty result.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be 'line' or 'character', not {unit!r}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    body = F.coalesce(F.col("text"), F.lit(""))
    marked = body.contains(PREFIX) | body.contains(SUFFIX) | body.contains(MIDDLE)
    plain = (body == "") | marked | (h[2] % 100 >= percent)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), digest.alias("digest"))
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    drawn = rows.select("id", "text", form.alias("form"), h[0].alias("h1"), h[1].alias("h2"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return drawn.mapInArrow(lambda batches: _rearranged(batches, unit), schema).withColumnRenamed("id", doc_id)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` gave this output and form."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
