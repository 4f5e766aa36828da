"""Forward-looking models on the maintenance history, with Spark ML.

- :func:`failure_risk` scores each equipment's chance of corrective work in
  the next quarter from features dated before a cut date.
- :func:`repair_duration` predicts an intervention's duration from its type,
  order and equipment attributes.
- :func:`maintenance_clusters` groups equipment into maintenance profiles.

Features are per-equipment or per-row aggregates built with DataFrame
operations (intervention hours are summed per order before any join), so
training data grows with the fleet, not with the intervention volume.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import QuantileDiscretizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier import config
from atelier.functions import score
from atelier.operators.distribution import exact_percentiles
from atelier.session import materialize


def _day(value) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value.isoformat()).cast("date")


def _months_later(value, months: int) -> _dt.date:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    y, m = divmod(value.month - 1 + months, 12)
    return _dt.date(value.year + y, m + 1, value.day)


# ----------------------------------------------------------- failure risk

RISK_FEATURES = [
    "corrective_90d",
    "corrective_180d",
    "corrective_365d",
    "orders_365d",
    "preventive_365d",
    "open_orders",
    "days_since_corrective",
    "hours_365d",
    "cost_365d",
    "age_years",
    "criticality_score",
]


def equipment_features(
    equipment_state: DataFrame, order_state: DataFrame, interventions: DataFrame, cutoff
) -> DataFrame:
    """Per-equipment history features using only data dated before ``cutoff``."""
    t = _day(cutoff)
    created = F.col("creation_date")
    before = created < t
    age = F.datediff(t, created)
    corrective = F.col("work_order_type") == F.lit(config.TYPE_CORRECTIVE)
    preventive = F.col("work_order_type") == F.lit(config.TYPE_PREVENTIVE)

    def n(cond: Column) -> Column:
        return F.sum(F.when(before & cond, 1).otherwise(0)).cast("double")

    orders = order_state.where(F.col("equipment_id").isNotNull()).groupBy("equipment_id").agg(
        n(corrective & (age <= 90)).alias("corrective_90d"),
        n(corrective & (age <= 180)).alias("corrective_180d"),
        n(corrective & (age <= 365)).alias("corrective_365d"),
        n(age <= 365).alias("orders_365d"),
        n(preventive & (age <= 365)).alias("preventive_365d"),
        n(F.col("completion_date").isNull() | (F.col("completion_date") >= t)).alias("open_orders"),
        F.max(F.when(before & corrective, created)).alias("_last_corrective"),
    )
    start = F.to_date("started_at")
    work = (
        interventions.where((start < t) & (F.datediff(t, start) <= 365))
        .groupBy("work_order_id")
        .agg(
            F.sum(F.greatest(F.coalesce("duration_hours", F.lit(0.0)), F.lit(0.0))).alias("_h"),
            F.sum(F.coalesce(F.col("parts_cost") + F.col("labor_cost"), F.lit(0.0))).alias("_c"),
        )
        .join(order_state.select("work_order_id", "equipment_id"), "work_order_id", "inner")
        .groupBy("equipment_id")
        .agg(F.sum("_h").alias("hours_365d"), F.sum("_c").alias("cost_365d"))
    )
    base = equipment_state.select(
        "equipment_id",
        (F.datediff(t, "installation_date") / F.lit(config.DAYS_PER_YEAR)).alias("age_years"),
        score("criticality", config.CRITICALITY_SCORES, config.CRITICALITY_DEFAULT_SCORE)
        .cast("double")
        .alias("criticality_score"),
    )
    out = base.join(orders, "equipment_id", "left").join(work, "equipment_id", "left")
    return out.select(
        "equipment_id",
        *[
            F.coalesce(
                (F.datediff(t, "_last_corrective").cast("double") if c == "days_since_corrective" else F.col(c)),
                F.lit(9999.0 if c == "days_since_corrective" else 0.0),
            )
            .cast("double")
            .alias(c)
            for c in RISK_FEATURES
        ],
    )


def corrective_labels(equipment_state: DataFrame, order_state: DataFrame, start, end) -> DataFrame:
    """1 for equipment with an order typed exactly corrective created in [start, end), else 0."""
    hit = (
        order_state.where(
            (F.col("work_order_type") == F.lit(config.TYPE_CORRECTIVE))
            & (F.col("creation_date") >= _day(start))
            & (F.col("creation_date") < _day(end))
        )
        .select("equipment_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    return equipment_state.select("equipment_id").join(hit, "equipment_id", "left").select(
        "equipment_id", F.coalesce("label", F.lit(0.0)).alias("label")
    )


@dataclass
class RiskModel:
    model: PipelineModel
    scores: DataFrame


def failure_risk(
    equipment_state: DataFrame,
    order_state: DataFrame,
    interventions: DataFrame,
    windows: config.ModelWindows = config.DEFAULT_MODEL_WINDOWS,
) -> RiskModel:
    """Train on features before ``train_until`` and labels of the next quarter; score at ``score_until``."""
    train_end = _months_later(windows.train_until, windows.label_months)
    train = equipment_features(equipment_state, order_state, interventions, windows.train_until).join(
        corrective_labels(equipment_state, order_state, windows.train_until, train_end), "equipment_id"
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=3, seed=7),
        ]
    )
    model = pipeline.fit(train)
    current = equipment_features(equipment_state, order_state, interventions, windows.score_until)
    scored = model.transform(current).select(
        "equipment_id", vector_to_array("probability")[1].alias("risk_score")
    )
    return RiskModel(model, scored)


# -------------------------------------------------------- repair duration

DURATION_CATEGORIES = ["intervention_type", "work_order_type", "priority", "equipment_type", "criticality"]

#: Bands of equal size into which the trees put the age of equipment.
AGE_BANDS = 64


def duration_rows(interventions: DataFrame, order_state: DataFrame, equipment_state: DataFrame) -> DataFrame:
    """Interventions with a positive duration and a start, with order and equipment attributes (NULL if unknown)."""
    orders = order_state.select("work_order_id", "equipment_id", "work_order_type", "priority")
    equipment = equipment_state.select("equipment_id", "equipment_type", "criticality", "installation_date")
    return (
        interventions.where((F.col("duration_hours") > 0) & F.col("started_at").isNotNull())
        .select("intervention_id", "work_order_id", "intervention_type", "started_at", "duration_hours")
        .join(orders, "work_order_id", "left")
        .join(equipment, "equipment_id", "left")
        .withColumn(
            "age_years",
            F.coalesce(
                F.datediff(F.to_date("started_at"), "installation_date") / F.lit(config.DAYS_PER_YEAR), F.lit(-1.0)
            ),
        )
    )


def _medians(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median duration and row count per combination of ``keys`` (NULL a value of its own)."""
    packed = rows.select(F.struct(*keys).alias("_seg"), "duration_hours")
    med = exact_percentiles(packed, "_seg", "duration_hours", levels=(0.5,))
    return med.select(*[F.col(f"_seg.{k}").alias(k) for k in keys], F.col("p50").alias("_median"), F.col("n").alias("_support"))


def median_table(train: DataFrame, levels: list[list[str]], min_support: int) -> DataFrame:
    """Median durations per combination of each level's keys with enough rows, and over all rows (no keys).

    One row per combination: level, keys (names joined by commas), the keys'
    values, median. The table is all that :func:`predict_medians` needs.
    """
    names = sorted({key for keys in levels for key in keys})
    whole = exact_percentiles(train.select(F.lit(1).alias("_all"), "duration_hours"), "_all", "duration_hours", levels=(0.5,))
    tables = [(_medians(train, keys).where(F.col("_support") >= min_support), keys, "_median") for keys in levels] + [(whole, [], "p50")]
    parts = [
        table.select(
            F.lit(level).alias("level"),
            F.lit(",".join(keys)).alias("keys"),
            *[(F.col(name) if name in keys else F.lit(None).cast("string")).alias(name) for name in names],
            F.col(median).alias("median"),
        )
        for level, (table, keys, median) in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, parts)


def predict_medians(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the median of the finest level of a :func:`median_table` that has their keys as ``prediction``."""
    levels = table.select("level", "keys").distinct().orderBy("level").collect()
    out, found = rows, []
    for level, names in levels:
        of_level = table.where(F.col("level") == level)
        if not names:
            found.append(F.lit(of_level.first()["median"]))
            continue
        keys = names.split(",")
        renamed = of_level.select(*[F.col(k).alias(f"_k{level}_{k}") for k in keys], F.col("median").alias(f"_m{level}"))
        out = out.join(renamed, [out[k].eqNullSafe(renamed[f"_k{level}_{k}"]) for k in keys], "left").drop(*[f"_k{level}_{k}" for k in keys])
        found.append(F.col(f"_m{level}"))
    return out.withColumn("prediction", F.coalesce(*found, F.lit(None).cast("double"))).drop(*[f"_m{level}" for level, _ in levels])


def _median_predict(train: DataFrame, rows: DataFrame, levels: list[list[str]], min_support: int) -> DataFrame:
    return predict_medians(materialize(median_table(train, levels, min_support), "duration-medians"), rows)


def _mae(pred: DataFrame) -> float:
    return pred.agg(F.avg(F.abs(F.col("prediction") - F.col("duration_hours")))).first()[0] or 0.0


def equal_rows(rows: DataFrame) -> DataFrame:
    """Training rows that don't differ in attributes, age band and duration as one row, with their number as ``weight``."""
    return rows.groupBy(*DURATION_CATEGORIES, "age_band", "duration_hours").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_duration_trees(rows: DataFrame) -> PipelineModel:
    """Boosted trees whose bins hold every label in ``rows``, and one more for labels not seen there.

    Trees tell numbers apart only by bins, so ages are put into as many bands first.
    Equal rows then become one weighted row, which gives the same trees. What each
    of the many passes reads is thus bounded by the combinations of attributes,
    not by the number of interventions.
    """
    bands = QuantileDiscretizer(numBuckets=AGE_BANDS, inputCol="age_years", outputCol="age_band", relativeError=0.001).fit(rows)
    train = materialize(equal_rows(bands.transform(rows)), "duration-training")
    labels = train.agg(*[F.count_distinct(c) for c in DURATION_CATEGORIES]).first()
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in DURATION_CATEGORIES
    ]
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in DURATION_CATEGORIES] + ["age_band"], outputCol="features")
    gbt = GBTRegressor(
        labelCol="duration_hours", featuresCol="features", weightCol="weight", lossType="absolute", maxIter=40, maxDepth=4, maxBins=max(AGE_BANDS, *(n + 2 for n in labels)), seed=7
    )
    return PipelineModel([bands, *Pipeline(stages=[*indexers, assembler, gbt]).fit(train).stages])


@dataclass
class DurationModel:
    name: str
    model: object
    predictions: DataFrame
    validation_mae: dict


def repair_duration(rows: DataFrame, test_from, validate_from) -> DurationModel:
    """Choose among median tables and a gradient-boosted model by validation error, then refit.

    Candidates are fitted on rows started before ``validate_from`` and scored
    on [validate_from, test_from); the best is refitted on every row before
    ``test_from`` and predicts the rows from ``test_from`` on. Predictions are
    never negative.
    """
    t_test, t_val = _day(test_from), _day(validate_from)
    day = F.to_date("started_at")
    history, test = rows.where(day < t_test), rows.where(day >= t_test)
    fit_part, val_part = history.where(day < t_val), history.where(day >= t_val)
    median_levels = {
        "type_median": [["intervention_type"]],
        "segment_median": [["intervention_type", "work_order_type", "priority"], ["intervention_type", "work_order_type"], ["intervention_type"]],
    }
    scores = {}
    for name, levels in median_levels.items():
        scores[name] = _mae(_median_predict(fit_part, val_part, levels, 30))
    gbt_val = fit_duration_trees(fit_part).transform(val_part)
    scores["gbt_absolute"] = _mae(gbt_val)
    best = min(scores, key=scores.get)
    if best == "gbt_absolute":
        model = fit_duration_trees(history)
        pred = model.transform(test)
    else:
        model = materialize(median_table(history, median_levels[best], 30), "duration-medians")
        pred = predict_medians(model, test)
    out = pred.select("intervention_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_hours"))
    return DurationModel(best, model, out, scores)


# ------------------------------------------------------------- clusters

CLUSTER_FEATURES = [
    "orders_per_year",
    "corrective_share",
    "preventive_share",
    "interventions_per_order",
    "mean_intervention_cost",
    "mean_intervention_hours",
]


def maintenance_profile(equipment_state: DataFrame, order_state: DataFrame, interventions: DataFrame) -> DataFrame:
    """Per equipment: order frequency, mix of corrective and preventive work, intervention load and cost."""
    per_order = interventions.groupBy("work_order_id").agg(
        F.count(F.lit(1)).alias("_iv"),
        F.sum(F.coalesce(F.col("parts_cost") + F.col("labor_cost"), F.lit(0.0))).alias("_cost"),
        F.sum(F.coalesce(F.greatest("duration_hours", F.lit(0.0)), F.lit(0.0))).alias("_hours"),
    )
    orders = order_state.where(F.col("equipment_id").isNotNull()).join(per_order, "work_order_id", "left")
    span_years = F.greatest(
        F.datediff(F.max("creation_date"), F.min("creation_date")) / F.lit(config.DAYS_PER_YEAR), F.lit(0.25)
    )
    per_equipment = orders.groupBy("equipment_id").agg(
        (F.count(F.lit(1)) / span_years).alias("orders_per_year"),
        F.avg((F.col("work_order_type") == F.lit(config.TYPE_CORRECTIVE)).cast("double")).alias("corrective_share"),
        F.avg((F.col("work_order_type") == F.lit(config.TYPE_PREVENTIVE)).cast("double")).alias("preventive_share"),
        F.avg(F.coalesce("_iv", F.lit(0)).cast("double")).alias("interventions_per_order"),
        (F.sum("_cost") / F.greatest(F.sum("_iv"), F.lit(1))).alias("mean_intervention_cost"),
        (F.sum("_hours") / F.greatest(F.sum("_iv"), F.lit(1))).alias("mean_intervention_hours"),
    )
    return equipment_state.select("equipment_id").join(per_equipment, "equipment_id", "left").select(
        "equipment_id", *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in CLUSTER_FEATURES]
    )


def maintenance_clusters(profile: DataFrame, k: int = 4) -> tuple[PipelineModel, DataFrame]:
    """K-means on standardised profiles; returns the model and equipment_id, profile_id and features.

    Fitting reads the profiles several times, so they are stored first.
    """
    profile = materialize(profile, "maintenance-profiles")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=7, featuresCol="features", predictionCol="profile_id"),
        ]
    )
    model = pipeline.fit(profile)
    return model, model.transform(profile).select("equipment_id", "profile_id", *CLUSTER_FEATURES)
