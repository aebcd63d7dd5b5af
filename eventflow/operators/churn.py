"""Churn scoring from session behaviour, with cross-fitting.

Each labelled user is scored by a model trained on the other folds only, so
no score depends on the user's own label.  Folds come from a hash of the
user id, and every model is a Spark ML pipeline (assembler, scaler, logistic
regression) trained and applied on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.config import shared_dir

FEATURES = [
    "log_sessions",
    "log_events",
    "avg_events_per_session",
    "log_avg_duration",
    "bounce_rate",
    "active_days",
    "last_seen_days",
    "tenure_days",
]


def churn_features(features: DataFrame, labels: DataFrame, key: str = "user_id") -> DataFrame:
    """Join per-user behaviour features to known labels and derive model inputs.

    Every input comes from the click log; labels contribute only the target.
    Recency enters as the day of the last session (standardized before
    fitting, so its origin does not matter) and tenure as days between the
    first and the last session."""
    known = labels.where(F.col("churned").isNotNull()).select(key, "churned")
    joined = features.join(known, key, "inner")
    day = F.lit(86400.0)
    return joined.select(
        key,
        F.col("churned").cast("double").alias("label"),
        F.log1p("sessions").alias("log_sessions"),
        F.log1p("total_events").alias("log_events"),
        F.col("avg_events_per_session").cast("double").alias("avg_events_per_session"),
        F.log1p("avg_duration_sec").alias("log_avg_duration"),
        F.col("bounce_rate").cast("double").alias("bounce_rate"),
        F.col("active_days").cast("double").alias("active_days"),
        (F.unix_seconds("last_seen") / day).alias("last_seen_days"),
        ((F.unix_seconds("last_seen") - F.unix_seconds("first_seen")) / day).alias("tenure_days"),
    )


def cross_fitted_scores(rows: DataFrame, key: str = "user_id", folds: int = 5, seed: int = 7) -> DataFrame:
    """``key`` and ``churn_score`` (probability of label 1) for every row,
    each from a model fitted on the rows of the other folds."""
    fold = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(folds))
    # Training makes many passes; checkpoint the (one row per user) input to
    # the shared checkpoint folder so the sessionization behind it runs once.
    shared_dir(rows.sparkSession)
    data = rows.withColumn("_fold", fold).checkpoint(eager=True)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    scored = None
    for k in range(folds):
        model = pipeline.fit(data.where(F.col("_fold") != k))
        part = model.transform(data.where(F.col("_fold") == k)).select(
            key, vector_to_array("probability")[1].alias("churn_score")
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored
