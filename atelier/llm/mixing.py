"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is as many words long as the corpus, and each word of it goes to a
source by highest quotients ``target / (2 k + 1)``. So every source gets a whole
number of words that lies next to its target, however small it is beside the
others. A source's documents are then put in a seeded order, and its words are
taken from the top of that order, starting again there when it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.common import WORD_PATTERN, stored

#: Share of a source's documents (one in so many) that are summed in one task.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Target of each source, in words: (name, unnamed, source_size, target).

    ``sizes`` has one row a source (name, unnamed, source_size). Sources weigh
    1, 2, 3, 1, ... in order of their names, the unnamed one last, and share the
    sum of all sizes by weight. No target exceeds ``max_repeats`` times its
    source; what lies above is shared again by weight among the others.
    """
    everything = Window.partitionBy()
    weighed = sizes.withColumn("weight", (F.row_number().over(Window.orderBy("unnamed", "name")) - 1) % 3 + 1)
    full = F.col("source_size") * max_repeats
    # Sources fill up in the order of size per weight. The level is the share per unit of
    # weight at the first source that the level does not fill.
    order = Window.orderBy(full / F.col("weight"), "unnamed", "name").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(order), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0))
    )
    levels = weighed.withColumn("level", level).withColumn("open", full / F.col("weight") >= F.col("level"))
    first = F.min(F.when(F.col("open"), F.struct(full / F.col("weight"), "unnamed", "name", "level"))).over(everything)["level"]
    return levels.select("name", "unnamed", "source_size", F.least(full.cast("double"), F.col("weight") * first).alias("target"))


def block_quotas(targets: DataFrame, blocks: int | Column) -> DataFrame:
    """Blocks for each source, by the ``blocks`` highest quotients: adds ``quota``.

    Only the quotients near the last one that wins are compared, a few per
    source, so there can be as many blocks as the corpus has words.
    """
    everything = Window.partitionBy()
    share = F.col("target") / F.sum("target").over(everything)
    # With n sources, this method gives each at least share * (blocks - n / 2) - 1/2 blocks
    # and at most share * (blocks + n / 2) + 1/2. One more on either side covers rounding.
    spread = F.count("*").over(everything) / 2
    bounds = targets.withColumn("blocks", F.lit(blocks)).where("target > 0").select(
        "name",
        "unnamed",
        "target",
        "blocks",
        F.greatest(F.lit(0), F.ceil(share * (F.col("blocks") - spread) - 1.5)).cast("long").alias("sure"),
        F.ceil(share * (F.col("blocks") + spread) + 1.5).cast("long").alias("most"),
    )
    offers = bounds.withColumn("open", F.col("blocks") - F.sum("sure").over(everything)).withColumn("k", F.explode(F.sequence("sure", "most")))
    rank = F.row_number().over(Window.orderBy(F.desc(F.col("target") / (2 * F.col("k") + 1)), "unnamed", "name", "k"))
    won = offers.withColumn("won", rank <= F.col("open"))
    quotas = won.groupBy("name", "unnamed").agg((F.min("sure") + F.count_if("won")).alias("quota"))
    return targets.join(quotas, ["name", "unnamed"], "left").fillna(0, ["quota"])


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Words that the mix takes of each row of ``docs``: (doc_id, size, source_size, target, taken).

    The mix is as long as the corpus. ``size`` is the number of words (null
    text: 0), ``target`` that of the row's source in words, ``taken`` counts
    repeats and is at most ``max_repeats`` times ``size``. A source's taken
    words differ from its target by rounding only, so one with few words has its
    part beside any number of others. Null is a source of its own. The same rows and seed give the same mix,
    however they are partitioned. An empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            word_count(F.col(text)).alias("size"),
            F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"),
            F.col(source).isNull().alias("unnamed"),
            F.xxhash64(F.col(doc_id), F.lit(seed)).alias("place"),
        ).withColumn("slice", F.pmod(F.shiftright("place", 40), F.lit(SLICES)).cast("int")),
        "mix-sizes",
    )
    slices = rows.groupBy("name", "unnamed", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = F.sum("slice_size").over(Window.partitionBy("name", "unnamed").orderBy("slice")) - F.col("slice_size")
    targets = source_targets(slices.groupBy("name", "unnamed").agg(F.sum("slice_size").alias("source_size")), max_repeats)
    takes = block_quotas(targets, F.sum("source_size").over(Window.partitionBy())).withColumn("words", F.least("quota", F.col("source_size") * max_repeats))
    starts = slices.withColumn("earlier", earlier).join(takes, ["name", "unnamed"])

    before = F.col("earlier") + F.sum("size").over(Window.partitionBy("name", "unnamed", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    turns = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    rest = F.col("words") - turns * F.col("source_size")
    taken = turns * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (
        rows.join(starts, ["name", "unnamed", "slice"])
        .withColumn("before", before)
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def repeat_to_weights(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``docs``, all columns unchanged, with each row as often as the mix takes its words.

    A document that the mix takes in part counts as taken if that is half of it
    or more. Documents without words, and rows without an id, stay once.
    """
    taken = mix(docs, doc_id, text, source, **options).where("size > 0").groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    # The row travels as one value, so no name of its columns can clash with those beside it.
    rows = docs.select(F.col(doc_id).alias("id"), F.struct("*").alias("row"))
    joined = rows.join(taken.where("times != 1").withColumnRenamed("doc_id", "id"), "id", "left").where("times is null or times > 0")
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.coalesce("times", F.lit(1)))).alias("copy")).select("row.*")
