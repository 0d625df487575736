"""Forecast of customers' spend over the coming days from their recent payments (MLlib)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.config import PaymentRules
from valuelens.functions.dates import day_of
from valuelens.functions.money import cents_to_yuan, to_cents
from valuelens.operators.payments import counted, distinct_payments

#: Amounts count towards two of the features only up to so many yuan: what is left out are rare large payments.
USUAL_AMOUNTS = (100, 200)
SPEND_FEATURES = ("spend", "payments", "days", "largest", "recent_spend", "last_day", *(f"spend_to_{a}" for a in USUAL_AMOUNTS))


def spend_features(log: DataFrame, start: dt.date, end: dt.date, rules: PaymentRules = PaymentRules()) -> DataFrame:
    """Per customer who paid in [``start``, ``end``): exact ``spend`` and what else the forecast goes by.

    Payments are combined per customer and day first, so one who pays very often is no burden on a task.
    """
    first, last = (F.lit(d).cast("timestamp_ntz") for d in (start, end))
    paid = log.filter(counted(rules) & (F.col("pay_ts") >= first) & (F.col("pay_ts") < last))
    cents, day = to_cents("amount"), F.datediff(day_of("pay_ts"), F.lit(start))
    days = (distinct_payments(paid.select("pay_id", "user_id", "pay_ts", "amount")).groupBy("user_id", day.alias("day"))
            .agg(F.sum(cents).alias("cents"), F.count(F.lit(1)).alias("payments"), F.max("amount").alias("largest"),
                 *(F.sum(F.least(cents, F.lit(100 * a))).alias(f"to_{a}") for a in USUAL_AMOUNTS)))
    half = (end - start).days // 2
    return days.groupBy("user_id").agg(
        cents_to_yuan(F.sum("cents")).alias("spend"), F.sum("payments").cast("double").alias("payments"),
        F.count(F.lit(1)).cast("double").alias("days"), F.max("largest").alias("largest"),
        cents_to_yuan(F.coalesce(F.sum(F.when(F.col("day") >= half, F.col("cents"))), F.lit(0))).alias("recent_spend"),
        F.max("day").cast("double").alias("last_day"),
        *(cents_to_yuan(F.sum(f"to_{a}")).alias(f"spend_to_{a}") for a in USUAL_AMOUNTS))


def fit_forecast(rows: DataFrame, rounds: int = 12) -> PipelineModel:
    """Fit ``next_spend`` of ``rows`` on their :func:`spend_features` with least absolute errors.

    Spend is very uneven, and squared errors would follow the few largest accounts.
    Each round weighs customers by one over their last error, which turns
    least squares into least absolute errors.
    """
    assemble = VectorAssembler(inputCols=list(SPEND_FEATURES), outputCol="_features")
    linear = LinearRegression(featuresCol="_features", labelCol="next_spend", weightCol="_weight", predictionCol="_forecast",
                              solver="normal", regParam=1e-6)
    points = assemble.transform(rows).select("_features", "next_spend")
    weighted = points.withColumn("_weight", 1 / (1 + F.col("next_spend")))
    for _ in range(rounds):
        model = linear.fit(weighted)
        error = F.abs(F.col("next_spend") - F.col("_forecast"))
        weighted = model.transform(points).select("_features", "next_spend", (1 / F.greatest(error, F.lit(1.0))).alias("_weight"))
    return Pipeline(stages=[assemble, model]).fit(rows.limit(0))


def forecast_spend(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` with ``predicted_spend`` in yuan, never below 0."""
    return model.transform(features).withColumn("predicted_spend", F.greatest("_forecast", F.lit(0.0))).drop("_features", "_forecast")
