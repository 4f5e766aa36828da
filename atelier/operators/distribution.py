"""Distributions: exact and approximate percentiles, robust outliers, distinct estimates.

Exact percentiles are rank-based: values are counted per (group, value),
numbered by a distributed running count, and the rows at the target ranks
are looked up, so neither a dominant group nor a continuous value domain is
held in one task. Approximate measures use fixed-size sketches (GK summaries,
HLL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import month_text, round2
from atelier.operators.ranking import global_running_total
from atelier.session import materialize
from atelier.operators.kpi import approx_distinct

LEVELS = (0.5, 0.9, 0.99)


def _frequencies(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_freq"))


def exact_percentiles(df: DataFrame, key: str, value: str, levels=LEVELS) -> DataFrame:
    """n and the exact linear-interpolation percentiles of ``value`` per ``key`` (NULL a group).

    The p-quantile of a group's n sorted values x0..x(n-1) sits at h = (n-1)p:
    x(floor h) + (h - floor h) * (x(floor h + 1) - x(floor h)). Values are first
    counted per (key, value); ranks are then looked up in a distributed running
    count, so no group is held in one task or buffer.
    """
    return percentiles_by_rank(materialize(_frequencies(df, key, value), "value-counts"), key, value, levels)


def percentiles_by_rank(freq: DataFrame, key: str, value: str, levels=LEVELS) -> DataFrame:
    """Exact percentiles from (key, value, _freq) counts without gathering any group.

    The counts are numbered by a distributed running count in (key, value)
    order, and the two rows around each target rank are found by joining a
    small table of targets (groups x levels x 2) on the key and the rank
    interval.
    """
    ranked = global_running_total(
        freq,
        [F.col(key).asc_nulls_first(), F.col(value).asc()],
        "_freq",
        rank_col="_row",
        total_col="_upto",
    ).withColumn("_from", F.col("_upto") - F.col("_freq"))
    groups = ranked.groupBy(key).agg(F.sum("_freq").cast("long").alias("n"), F.min("_from").alias("_start"))
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(levels)])
    targets = (
        groups.select(key, "n", "_start", F.explode(wanted).alias("_lv"))
        .select(key, "n", "_start", F.col("_lv.i").alias("_i"), ((F.col("n") - 1) * F.col("_lv.p")).alias("_h"))
        .withColumn("_lo", F.floor("_h"))
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("n") - 1))
        .select(
            F.col(key).alias("_key"),
            "n",
            "_i",
            (F.col("_h") - F.col("_lo")).alias("_frac"),
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("side"), (F.col("_start") + F.col("_lo")).alias("rank")),
                    F.struct(F.lit(1).alias("side"), (F.col("_start") + F.col("_hi")).alias("rank")),
                )
            ).alias("_t"),
        )
    )
    hits = ranked.join(
        targets,
        ranked[key].eqNullSafe(targets["_key"])
        & (F.col("_t.rank") >= F.col("_from"))
        & (F.col("_t.rank") < F.col("_upto")),
        "inner",
    )
    per_level = hits.groupBy("_key", "n", "_i", "_frac").agg(
        F.max(F.when(F.col("_t.side") == 0, F.col(value))).alias("_x0"),
        F.max(F.when(F.col("_t.side") == 1, F.col(value))).alias("_x1"),
    ).withColumn("_q", F.col("_x0") + F.col("_frac") * (F.col("_x1") - F.col("_x0")))
    names = [f"p{round(p * 100)}" for p in levels]
    return per_level.groupBy(F.col("_key").alias(key), "n").agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )


def exact_duration_percentiles(interventions: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of duration per intervention type."""
    return exact_percentiles(interventions, "intervention_type", "duration_hours")


def approx_duration_percentiles(interventions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate duration percentiles per type with a rank error of about 1 / ``accuracy``.

    ``percentile_approx`` returns values from the data, so each lies between
    the group's minimum and maximum.
    """
    h = F.col("duration_hours")
    q = F.percentile_approx(h, [float(p) for p in LEVELS], accuracy)
    return (
        interventions.where(h.isNotNull())
        .groupBy("intervention_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "intervention_type",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def cost_outliers_by_type(interventions: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Interventions whose total cost has a robust z-score above ``threshold`` within their type.

    The score is (cost - median) / MAD, with the median absolute deviation.
    Both medians are exact and rank-based (see :func:`exact_percentiles`), so
    a dominant type is never gathered into one task; the per-type statistics
    join back as one row per type.
    """
    costed = materialize(
        interventions.where(F.col("parts_cost").isNotNull() & F.col("labor_cost").isNotNull())
        .select("intervention_id", "intervention_type", (F.col("parts_cost") + F.col("labor_cost")).alias("total_cost")),
        "costed-interventions",
    )
    counts = materialize(_frequencies(costed, "intervention_type", "total_cost"), "cost-counts")
    medians = percentiles_by_rank(counts, "intervention_type", "total_cost", levels=(0.5,)).select(
        F.col("intervention_type").alias("_type"), F.col("p50").alias("median_cost")
    )
    # The counted costs hold all that the second median needs; the rows are not read again for it.
    deviations = (
        counts.join(medians, F.col("intervention_type").eqNullSafe(F.col("_type")))
        .groupBy("intervention_type", F.abs(F.col("total_cost") - F.col("median_cost")).alias("_dev"))
        .agg(F.sum("_freq").alias("_freq"))
    )
    mads = (
        percentiles_by_rank(materialize(deviations, "deviation-counts"), "intervention_type", "_dev", levels=(0.5,))
        .select(F.col("intervention_type").alias("_t2"), F.col("p50").alias("mad_cost"))
        .join(medians, F.col("_t2").eqNullSafe(F.col("_type")), "inner")
        .select(F.col("_type").alias("intervention_type"), "median_cost", "mad_cost")
        .where(F.col("mad_cost") > 0)
    )
    z = (F.col("total_cost") - F.col("median_cost")) / F.col("mad_cost")
    stats = mads.withColumnRenamed("intervention_type", "_type")
    return (
        costed.join(stats, costed.intervention_type.eqNullSafe(stats._type), "inner")
        .select(
            "intervention_id",
            "intervention_type",
            "total_cost",
            "median_cost",
            "mad_cost",
            z.alias("_z"),
        )
        .where(F.col("_z") > threshold)
        .select(
            "intervention_id",
            "intervention_type",
            "total_cost",
            "median_cost",
            "mad_cost",
            round2("_z").alias("robust_z"),
        )
    )


def approx_distinct_technicians_by_month(work_orders: DataFrame) -> DataFrame:
    """Rows and estimated distinct technicians per creation month (HLL sketch)."""
    return (
        work_orders.where(F.col("creation_date").isNotNull())
        .groupBy(month_text("creation_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            approx_distinct("assigned_technician").alias("approx_technicians"),
        )
        .orderBy("month")
    )
