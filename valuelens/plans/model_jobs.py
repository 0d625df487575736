"""Model jobs: churn classifiers and k-means segmentation of payment-log customers."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.config import PaymentRules, SegmentRules
from valuelens.operators import churn, clustering, features, forecast
from valuelens.plans.payment_jobs import rfm_scoring_from_payments
from valuelens.plans.snapshot_jobs import rfm_scored_customers
from valuelens.sources.tables import churn_labels, payment_log
from valuelens.sources.workspace import new_dir, reliable

SEGMENTS = SegmentRules()
PAYMENTS = PaymentRules()


def churn_model_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on labelled customers outside the hold-out; predictions for the held-out customers.

    The fitted pipeline is saved (to ``model_dir`` or a fresh workspace folder).
    """
    rows = churn.labelled(churn.churn_features(rfm_scored_customers(spark, data_dir)), churn_labels(spark, data_dir))
    held_out = churn.holdout_flag(F.col("user_id"))
    model = churn.train(rows.filter(~held_out))
    model.save(model_dir or new_dir(spark, "churn_model"))
    return churn.score(model, rows.filter(held_out)).select("user_id", "churned", "churn_probability")


def churn_model_score(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      scores_dir: str | None = None) -> DataFrame:
    """Train on all labelled customers, score every customer with complete measures, write the scores.

    Returns the written score table.
    """
    feats = churn.churn_features(rfm_scored_customers(spark, data_dir))
    labels = churn_labels(spark, data_dir)
    model = churn.train(churn.labelled(feats, labels))
    model.save(model_dir or new_dir(spark, "churn_model"))
    known = labels.select("user_id", F.lit(1).alias("labelled"))
    scored = (churn.score(model, feats).join(known, "user_id", "left")
              .select("user_id", "churn_probability", F.coalesce(F.col("labelled"), F.lit(0)).alias("labelled")))
    target = scores_dir or new_dir(spark, "churn_scores")
    scored.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def segmentation_from_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-cluster k-means on 0-1 scaled RFM of customers built from the payment log."""
    points = reliable(features.minmax_scale(rfm_scoring_from_payments(spark, data_dir), features.RFM_FEATURES,
                                            features.NORM_COLUMNS))
    model = clustering.fit_kmeans(points, rules=SEGMENTS)
    centres = clustering.with_rank_names(spark, clustering.model_centres(model), SEGMENTS)
    labelled = clustering.assign_nearest(points, centres, distance=None)
    return labelled.select("user_id", *features.NORM_COLUMNS, "cluster_label",
                           clustering.segment_name(F.col("cluster_label"), centres).alias("segment"))


def churn_model_evaluation(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """One row judging the churn classifier on its held-out customers.

    ``auc`` is the area under the ROC curve, computed by MLlib's evaluator on
    every distinct score (no binning); precision and recall count customers
    whose probability reaches ``threshold`` as predicted churners.
    """
    held_out = churn_model_train(spark, data_dir)
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="churned",
                                        metricName="areaUnderROC", numBins=0).evaluate(
        held_out.withColumn("churned", F.col("churned").cast("double")))
    predicted = F.col("churn_probability") >= threshold
    counts = held_out.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churned") == 1).alias("churned"),
        F.count_if(predicted & (F.col("churned") == 1)).alias("_tp"),
        F.count_if(predicted).alias("_pp"))
    return counts.select(
        "customers", "churned", F.lit(auc).alias("auc"),
        F.try_divide(F.col("_tp").cast("double"), F.col("_pp")).alias("precision"),
        F.try_divide(F.col("_tp").cast("double"), F.col("churned")).alias("recall"))


def spend_forecast(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Forecast customers' spend over 25 days from the 25 days before; forecasts and truth for held-out customers.

    Kept under ``run_dir``: the ``model``, and ``next_period``, the forecast for the 25 days after the
    log's last period for every customer who paid in it.
    """
    run_dir = run_dir or new_dir(spark, "spend_forecast")
    log = payment_log(spark, data_dir)
    early = forecast.spend_features(log, PAYMENTS.early_start, PAYMENTS.late_start, PAYMENTS)
    late = forecast.spend_features(log, PAYMENTS.late_start, PAYMENTS.late_end, PAYMENTS)
    spent_later = late.select("user_id", F.col("spend").alias("next_spend"))
    rows = reliable(early.join(spent_later, "user_id", "left").fillna(0.0, ["next_spend"]))
    held_out = churn.holdout_flag(F.col("user_id"))
    model = forecast.fit_forecast(rows.filter(~held_out))
    model.save(f"{run_dir}/model")
    forecast.forecast_spend(model, late).select("user_id", "predicted_spend").write.parquet(f"{run_dir}/next_period")
    return forecast.forecast_spend(model, rows.filter(held_out)).select(
        "user_id", F.col("spend").alias("early_spend"), F.col("next_spend").alias("actual_spend"), "predicted_spend")
