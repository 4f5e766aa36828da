"""How far apart the sources of each language are in their use of words.

Each source of a language is a row of counts over the language's common terms.
A segment tree over these counts has one node for each run of terms, and equal
runs share a node, within a source and between sources: most of a small
source's tree is the node for "none of these". Two sources are compared by
going down both trees at once. Where the same two nodes meet again, they are
priced once and counted as often as they meet.

Terms are dealt over blocks by hash, each with its own trees, so neither a large
vocabulary nor many sources have to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.common import stored, word_lists

#: Terms in a block, and sources on either side of a comparison, on average.
BLOCK_TERMS, SIDE_SOURCES = 4096, 128
#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 200_000
#: Shares are in billionths; every term counts this many times more than it occurs.
SCALE, EXTRA = 10**9, 5

#: A to Z in lower case; every other ASCII byte that is not a letter becomes a space.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source, as far as held at once."""
    held: dict[tuple, list[int]] = {}

    def handed_on() -> pa.RecordBatch:
        lang, source, term = (pa.array(c, pa.string()) for c in zip(*held))
        n, docs = (pa.array(c, pa.int64()) for c in zip(*held.values()))
        held.clear()
        return pa.RecordBatch.from_arrays([lang, source, term, n, docs], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            lang, source = lang.as_py(), source.as_py()
            held.setdefault((lang, source, None), [0, 0])
            seen: dict[bytes, int] = {}
            for terms in word_lists(text.as_py().encode().translate(_TERM_BYTES)):
                for term in terms:
                    seen[term] = seen.get(term, 0) + 1
            for term, n in seen.items():
                sums = held.setdefault((lang, source, term), [0, 0])
                sums[0] += n
                sums[1] += 1
            if len(held) > HELD_TERMS:
                yield handed_on()
    if held:
        yield handed_on()


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Occurrences and documents of each term: (lang, source, term, n, docs).

    Terms are runs of letters A to Z, in lower case, and of characters beyond
    ASCII. Null counts as an empty string in all three columns. Each language
    and source has one more row, with a null term, so that those without any
    term are known too.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))))
    counted = read.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def smoothed_share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + EXTRA) / (total + EXTRA * terms)), in whole numbers of any size."""
    wide = "decimal(38,0)"
    return 1 + F.call_function("div", (n + EXTRA).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)"), (total + EXTRA * terms).cast(wide))


def consed_trees(leaves: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Segment trees over the rows of ``leaves``, equal subtrees sharing a node.

    Returns the children (left, right) of the nodes of each level, roots first,
    and each row's root. The children of the last level are leaf values.
    """
    width = 1 << max(1, int(leaves.shape[1] - 1).bit_length())
    nodes = np.zeros((len(leaves), width), np.int64)
    nodes[:, : leaves.shape[1]] = leaves
    levels = []
    while nodes.shape[1] > 1:
        pairs = nodes.reshape(-1, 2)
        children, number = np.unique(pairs, axis=0, return_inverse=True)
        levels.append(children)
        nodes = number.reshape(len(nodes), -1)
    return levels[::-1], nodes[:, 0]


def meeting_leaves(levels: list[np.ndarray], a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaf values that meet in the trees with roots ``a`` and ``b``, and how often each two do."""
    left, right, times = np.array([a]), np.array([b]), np.array([1])
    for children in levels:
        met = np.stack([children[left], children[right]], 1).transpose(2, 0, 1).reshape(-1, 2)
        key = met[:, 0] * (int(met[:, 1].max()) + 1) + met[:, 1]
        _, first, same = np.unique(key, return_index=True, return_inverse=True)
        times = np.bincount(same, np.tile(times, 2)).astype(np.int64)
        left, right = met[first].T
    return left, right, times


def _distances(group: pa.Table) -> pa.Table:
    """Distance of each two sources over the terms of one block."""
    lang, i, j = (group.column(c)[0].as_py() for c in ("lang", "i", "j"))
    sources = {r["source"]: r for r in group.filter(pc.is_null(group.column("term"))).to_pylist()}
    names = sorted(sources)
    counts = group.filter(pc.is_valid(group.column("term")))
    out: dict[str, list] = {"lang": [], "a": [], "b": [], "value": []}
    terms, at = np.unique(counts.column("term").to_numpy(), return_inverse=True)
    values, leaf = np.unique(np.append(counts.column("n").to_numpy(), 0), return_inverse=True)
    # Value 0 is leaf 0, as no count is below it, and so are the places that fill up a tree.
    leaves = np.zeros((len(names), len(terms)), np.int64)
    row = {name: k for k, name in enumerate(names)}
    leaves[[row[s] for s in counts.column("source").to_pylist()], at] = leaf[:-1]
    shares = [
        np.array([1 + SCALE * (n + EXTRA) // (sources[s]["total"] + EXTRA * sources[s]["terms"]) if len(terms) else 0 for n in values.tolist()])
        for s in names
    ]
    levels, roots = consed_trees(leaves)
    filled = (1 << len(levels)) - len(terms)
    for x, a in enumerate(names):
        for y in range(x + 1, len(names)):
            b = names[y]
            if i != j and sources[a]["side"] == sources[b]["side"]:
                continue
            left, right, times = meeting_leaves(levels, roots[x], roots[y])
            value = int((np.abs(shares[x][left] - shares[y][right]) * times).sum()) - filled * abs(int(shares[x][0]) - int(shares[y][0]))
            for column, v in zip(out.values(), (lang, a, b, value)):
                column.append(v)
    return pa.table(out, pa.schema([("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), ("value", pa.int64())]))


def source_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum over all terms of the difference between two sources' shares: (lang, a, b, value), a before b.

    ``groups`` is (lang, source, total, terms): occurrences of common terms in
    the source, and the number of common terms of its language. ``counts`` is
    (lang, source, term, n), without zeros.
    """
    sides = groups.groupBy("lang").agg(F.ceil(F.count("*") / SIDE_SOURCES).cast("int").alias("sides"), F.ceil(F.greatest(F.lit(1), F.max("terms")) / BLOCK_TERMS).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("source"), "sides").cast("int").alias("side")
    members = groups.join(sides, "lang").select("lang", "source", "total", "terms", "sides", side, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    members = members.select("*", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"))
    block = F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block")
    none = F.lit(None).cast("long")
    placed = counts.join(sides, "lang").select("lang", "source", none.alias("total"), none.alias("terms"), "sides", side, block, "term", "n")
    meets = members.unionByName(placed).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
    tasks = meets.withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")}).drop("other", "sides")
    apart = tasks.groupBy("lang", "block", "i", "j").applyInArrow(_distances, "lang string, a string, b string, value long")
    return apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """What sets each source apart within its language: (lang, source, part, item, value, rank).

    Terms in at least ``least_docs`` documents of a language are common there,
    and each has a share of the language and of each source, in billionths,
    with 5 added to every count. Part "pair" has a row for each other source of
    the language: the sum of differences between the two sources' shares, 0
    without common terms. Part "term" has the ``top_terms`` terms that the source
    uses more than its language does, by difference. Ranks count from 1, highest
    value first, equal values by item in the order of UTF-8 bytes. Null is an
    empty string in all columns. Repeated rows count each. Other columns are not
    read. An empty table gives an empty result.
    """
    counts = stored(term_counts(docs, text, lang, source), "term-counts")
    common = stored(
        counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs"),
        "common-terms",
    )
    used = stored(counts.drop("docs").join(common, ["lang", "term"]), "common-counts")
    languages = common.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0, ["total", "terms", "lang_total"]),
        "sources",
    )

    apart = source_distances(groups.select("lang", "source", "total", "terms"), used.select("lang", "source", "term", "n"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("way")
    pairs = apart.select("lang", ways, "value").select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")

    more = smoothed_share(F.col("n"), F.col("total"), F.col("terms")) - smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = used.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.cast("long").alias("value")).where("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top_terms))
