"""Document fingerprints by winnowing, in DataFrame functions only.

A text is cut into tokens: words, with longer words in pieces of eight
characters. Each run of four tokens is hashed, and of each window of
consecutive hashes the smallest is selected, the rightmost one where several
are equal. So any run of ``WINDOW + GRAM - 1`` tokens that two texts share puts
at least one equal hash into both fingerprints. A selected hash keeps its
position: both are held in one long, the upper 33 bits of the hash above the
position, counted down so that the smallest number is the rightmost tie.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A token is at most eight characters without white space.
TOKEN = r"[^\x20\x09-\x0D]{1,8}"
#: Tokens in a run and runs in a window; both are powers of two.
GRAM = 4
WINDOW = 16
_LAST = (1 << 31) - 1


def with_selected(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Adds the selected hashes of a column without nulls as an array of longs, in the order of their positions.

    A text with fewer tokens than a run has one hash of all its tokens, one
    without tokens has none. Replaces columns named ``_hashes``, ``_runs`` and ``_least``.
    """
    hashes = docs.withColumn("_hashes", F.transform(F.regexp_extract_all(F.col(text), F.lit(TOKEN), F.lit(0)), lambda token: F.xxhash64(token)))
    # Runs and windows grow by doubling: two runs of two tokens make one of four.
    runs = _doubled(hashes.withColumn("_runs", F.col("_hashes")), "_runs", GRAM, lambda a, b: F.xxhash64(a, b))
    whole = F.slice(F.col("_runs"), F.lit(1), F.greatest(F.lit(1), F.size("_hashes") - GRAM + 1))
    placed = F.transform(whole, lambda run, at: run.bitwiseAND(F.lit(~_LAST)).bitwiseOR((F.lit(_LAST) - at).cast("long")))
    windows = runs.withColumn("_runs", placed).withColumn("_least", F.col("_runs"))
    least = _doubled(windows, "_least", WINDOW, lambda a, b: F.least(a, b))
    selected = F.array_distinct(F.slice(F.col("_least"), F.lit(1), F.greatest(F.lit(1), F.size("_runs") - WINDOW + 1)))
    return least.withColumn(into, selected).drop("_hashes", "_runs", "_least")


def _doubled(docs: DataFrame, column: str, length: int, function: Callable[[Column, Column], Column]) -> DataFrame:
    """Combines each value of an array with the ``length`` - 1 that follow, or as many as there are."""
    step = 1
    while step < length:
        later = F.slice(F.col(column), F.lit(step + 1), F.lit(_LAST >> 1))
        docs, step = docs.withColumn(column, F.zip_with(F.col(column), later, function)), 2 * step
    return docs


def written(selected: Column) -> Column:
    """A fingerprint as text: each hash in hexadecimal, an at sign and its token position."""
    return F.array_join(
        F.transform(selected, lambda v: F.concat(F.hex(F.shiftrightunsigned(v, 31)), F.lit("@"), (F.lit(_LAST) - v.bitwiseAND(F.lit(_LAST))).cast("string"))),
        " ",
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that are in both (Dice), whatever their positions; 1 if both are empty."""
    left, right = (F.array_distinct(F.transform(x, lambda v: F.shiftright(v, 31))) for x in (a, b))
    total = F.size(left) + F.size(right)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(left, right)) / total)


def with_next(docs: DataFrame, order: str, text: str, derive: Callable[[DataFrame], DataFrame], bytes_per_range: int = 16 << 20) -> DataFrame:
    """Adds the columns of ``derive`` and ``next``, a struct of all columns of the row that follows by ``order``.

    The first row follows the last. ``docs`` holds whole numbers in ``order``.
    Rows are dealt into ranges of about ``bytes_per_range`` bytes of ``text``. Each range
    also gets a copy of the first row after it, so that no row needs to look
    into another range. Rows without a number come first.
    """
    size = docs.agg(F.count("*").alias("n"), F.sum(F.octet_length(text)).alias("bytes")).first()
    ranges = max(1, (size.bytes or 0) // bytes_per_range)
    drawn = docs.where(F.pmod(F.xxhash64(order), F.lit(1 << 30)) < (1 << 30) * min(1.0, 100 * ranges / max(1, size.n))).where(F.col(order).isNotNull())
    sample = sorted(r[0] for r in drawn.select(order).collect())
    cuts = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    spread = docs.withColumn("_range", _range_of(F.col(order), cuts)).withColumn("_guest", F.lit(False))

    firsts = spread.groupBy("_range").agg(F.min(order).alias("_first"))
    after = F.coalesce(F.lead("_first").over(Window.orderBy("_range")), F.min("_first").over(Window.partitionBy()))
    # One row per range, so its size is that of a table of partitions.
    guests = F.broadcast(firsts.select(F.col("_range").alias("_host"), after.alias("_first")))
    copies = spread.join(guests, F.col(order) == F.col("_first")).withColumns({"_range": F.col("_host"), "_guest": F.lit(True)}).select(spread.columns)
    derived = derive(spread.unionByName(copies))
    return (
        derived.withColumn("next", F.lead(F.struct(*[c for c in derived.columns if c not in ("_range", "_guest")])).over(Window.partitionBy("_range").orderBy("_guest", order)))
        .where("not _guest")
        .drop("_range", "_guest")
    )


def _range_of(value: Column, cuts: list[int]) -> Column:
    """Number of ``cuts`` that are not above ``value``, found in two steps of about the square root of their number."""
    if not cuts:
        return F.lit(0)
    step = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    heads = F.split(F.lit(",".join(str(g[0]) for g in groups)), ",").cast("array<bigint>")
    lists = F.split(F.lit(";".join(",".join(map(str, g)) for g in groups)), ";")
    group = F.size(F.filter(heads, lambda c: c <= value))
    inner = F.size(F.filter(F.split(F.get(lists, group - 1), ",").cast("array<bigint>"), lambda c: c <= value))
    return F.when(group > 0, (group - 1) * step + inner).otherwise(0)


def compare_edited(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its second half replaced.

    The last floor(n / 2) code points of each text of n are replaced by the
    first as many (or all) of the next document by id; the first document
    follows the last. Returns (doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next), one row per row of ``docs``;
    the last two are the likeness of the text's fingerprint to that of the
    edited text and of the next document. A null text counts as empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    followed = with_next(rows, "doc_id", "text", lambda dealt: with_selected(dealt, "text", "own"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = followed.withColumn("n_chars", F.char_length("text").cast("long")).withColumn(
        "edited", F.concat(F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring(F.col("next.text"), F.lit(1), half))
    )
    return with_selected(edited, "edited", "changed").select(
        F.col("doc_id").alias(doc_id),
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written(F.col("own")).alias("fingerprint"),
        written(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next.own")).alias("near_next"),
    )
