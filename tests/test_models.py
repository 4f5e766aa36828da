"""Model quality on held-out periods."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from atelier.operators import models
from atelier.plans import jobs


def test_failure_risk_auc(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = jobs.failure_risk_model(spark, folder)
    labels = models.corrective_labels(jobs._equipment_state(spark, folder), jobs._order_state(spark, folder),
                                      "2025-04-01", "2025-07-01")
    scored = scores.join(labels, "equipment_id")
    assert scored.count() == jobs._equipment_state(spark, folder).count()
    assert scores.agg(F.min("risk_score"), F.max("risk_score")).first()[0] >= 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(scored)
    assert auc >= 0.65


def test_repair_duration_beats_type_median(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pred = jobs.repair_duration_model(spark, folder)
    rows = models.duration_rows(jobs._deduped_interventions(spark, folder), jobs._order_state(spark, folder),
                                jobs._equipment_state(spark, folder))
    cut = F.lit("2025-04-01").cast("date")
    test = rows.where(F.to_date("started_at") >= cut)
    baseline = models._mae(models._median_predict(rows.where(F.to_date("started_at") < cut), test, [["intervention_type"]], 1))
    got = test.join(pred, "intervention_id").withColumnRenamed("predicted_hours", "prediction")
    assert got.count() == test.count()
    assert got.agg(F.min("prediction")).first()[0] >= 0
    assert models._mae(got) <= 1.02 * baseline


def test_stored_medians_predict_alone(spark, scratch):
    rows = [("repair", "urgent", 2.0), ("repair", "urgent", 4.0), ("repair", "urgent", 9.0), ("repair", None, 5.0), ("check", "urgent", 1.0)]
    history = spark.createDataFrame(rows, "intervention_type string, priority string, duration_hours double")
    models.median_table(history, [["intervention_type", "priority"], ["intervention_type"]], 3).write.parquet(f"{scratch}/model")
    asked = spark.createDataFrame([("repair", "urgent"), ("repair", None), ("check", "urgent"), (None, None)], "intervention_type string, priority string")
    got = models.predict_medians(spark.read.parquet(f"{scratch}/model"), asked)
    assert {(r.intervention_type, r.priority): r.prediction for r in got.collect()} == {
        ("repair", "urgent"): 4.0, ("repair", None): 4.5, ("check", "urgent"): 4.0, (None, None): 4.0,
    }


def test_clusters_compute_the_profiles_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        computed.add(1)
        return float(value)

    ids = spark.range(40).select(F.col("id").cast("string").alias("equipment_id"), (F.col("id") % 7).cast("double").alias("x"))
    profile = ids.select("equipment_id", counted("x").alias(models.CLUSTER_FEATURES[0]), *[(F.col("x") * i).alias(c) for i, c in enumerate(models.CLUSTER_FEATURES[1:], 2)])
    _, assigned = models.maintenance_clusters(profile)
    assert len(assigned.collect()) == 40
    assert computed.value == 40


def test_equal_interventions_train_the_trees_as_one_weighted_row(spark):
    columns = [f"'{c}' as {c}" for c in models.DURATION_CATEGORIES]
    rows = spark.range(1000).selectExpr(*columns, "0.0 as age_band", "cast(if(id < 900, 2, 5) as double) as duration_hours")
    assert {(r.duration_hours, r.weight) for r in models.equal_rows(rows).collect()} == {(2.0, 900.0), (5.0, 100.0)}
