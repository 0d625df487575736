"""Churn classifier on RFM features and observed churn labels (MLlib).

Training and scoring are MLlib pipelines over DataFrames: the features are
assembled per row, the model is fitted with distributed gradient steps, and
probabilities come back as a column -- no customer rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.operators.features import complete_measures
from valuelens.sources.workspace import reliable

# Numeric features taken from the scored-customer table.
CHURN_FEATURES = ("R", "F", "M", "R_score", "F_score", "M_score", "age", "gender", "is_repeat_customer")


def churn_features(scored: DataFrame) -> DataFrame:
    """Scored customers with complete measures, features cast to double."""
    rows = complete_measures(scored)
    return rows.select("user_id", *[F.col(c).cast("double").alias(c) for c in CHURN_FEATURES])


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows joined to their observed churn label (exact, case-sensitive id match)."""
    return features.join(labels.select("user_id", F.col("churned").cast("int").alias("churned")), "user_id")


def holdout_flag(user_id: Column, last_digits: Sequence[str] = ("0", "1")) -> Column:
    """Customers held out from training: ids ending in one of ``last_digits``."""
    return F.substring(user_id, -1, 1).isin(*last_digits)


def churn_pipeline(features: Sequence[str] = CHURN_FEATURES, max_iter: int = 100, reg: float = 0.0) -> Pipeline:
    """Logistic regression on the features plus one-hot recency score (recency is not linear in churn)."""
    onehot = OneHotEncoder(inputCols=["R_score"], outputCols=["_r_score_1h"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*features, "_r_score_1h"], outputCol="_features", handleInvalid="skip")
    lr = LogisticRegression(featuresCol="_features", labelCol="churned", maxIter=max_iter, regParam=reg,
                            probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction")
    return Pipeline(stages=[onehot, assemble, lr])


def train(labelled_rows: DataFrame) -> PipelineModel:
    return churn_pipeline().fit(labelled_rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``churn_probability`` (probability of class 1)."""
    out = model.transform(rows)
    return out.withColumn("churn_probability", vector_to_array(F.col("_probability"))[1])


def score_unseen(features: DataFrame, labels: DataFrame, folds: int = 4) -> DataFrame:
    """``churn_probability`` of every customer in ``features``, never from a model that was fitted on their own label.

    Customers are dealt into ``folds`` by a hash of their id; each fold is scored by a model that is
    fitted on the labelled customers of the others. A fold whose others hold one outcome only gets that outcome's share, 0 or 1.
    """
    fold = F.pmod(F.xxhash64("user_id"), F.lit(folds)).alias("fold")
    rows = reliable(labelled(features, labels))
    scored = []
    for i in range(folds):
        others, own = rows.filter(fold != i), features.filter(fold == i)
        outcomes = [r["churned"] for r in others.select("churned").distinct().collect()]
        if len(outcomes) > 1:
            own = score(train(others), own)
        else:
            own = own.withColumn("churn_probability", F.lit(float(max(outcomes, default=0))))
        scored.append(own.select("user_id", "churn_probability"))
    return reduce(DataFrame.unionByName, scored)
