"""Predict a post's engagement from its author's follower count, language, location and posting time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p, sqrt, when, zeroifnull

from feedmill.functions.times import hour_of_day, iso_weekday
from feedmill.models.evaluation import DEFAULT_CUTOFF, report, split_by_time
from feedmill.operators.columns import filter_valid_post_time
from feedmill.runtime import materialize_with_metric, new_work_dir
from feedmill.sources import files

NUM_HASH_FEATURES = 512
RIDGE_REG_PARAM = 0.001

# Each author's effect is shrunk toward zero as if they had this many extra posts with zero residual.
AUTHOR_PRIOR_POSTS = 3


def examples(analytics_data: DataFrame) -> DataFrame:
    """Return the valid rows with the label ``actual``, defined as ``log1p(engagement)``."""
    valid_df = filter_valid_post_time(
        analytics_data.filter(col("engagement") >= 0), "timestamp"
    )
    return valid_df.select(
        "id",
        "posted_at",
        "user_id",
        "followers",
        "language",
        "location",
        log1p("engagement").alias("actual"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``features``. Feature hashing needs no vocabulary of languages or locations, and handles unseen values."""
    log_followers = when(col("followers") >= 0, log1p("followers"))
    derived_features = {
        "audience": log_followers,
        "audience_squared": log_followers * log_followers,
        "audience_unknown": log_followers.isNull().cast("double"),
        "hour": hour_of_day("posted_at").cast("string"),
        "weekday": iso_weekday("posted_at").cast("string"),
    }
    hasher = FeatureHasher(
        inputCols=[*derived_features, "language", "location"],
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    return hasher.transform(df.withColumns(derived_features))


@dataclass(frozen=True)
class EngagementModel:
    """A ridge regression plus a table of per-author effects estimated from its residuals."""

    regression: LinearRegressionModel
    author_effects: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> EngagementModel:
        features_df = _with_features(train_df)
        regression = LinearRegression(
            labelCol="actual", regParam=RIDGE_REG_PARAM, solver="normal"
        ).fit(features_df)
        effect = F.sum(col("actual") - col("prediction")) / (
            count("*") + AUTHOR_PRIOR_POSTS
        )
        return cls(
            regression,
            regression.transform(features_df)
            .groupBy("user_id")
            .agg(effect.alias("effect")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EngagementModel:
        effects = files.read_parquet(
            spark, f"{path}/authors", "user_id string, effect double"
        )
        return cls(LinearRegressionModel.load(f"{path}/regression"), effects)

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        self.author_effects.write.parquet(f"{path}/authors")

    def predict(self, df: DataFrame) -> DataFrame:
        scored = self.regression.transform(_with_features(df)).select(
            *df.columns, "prediction"
        )
        predicted = (col("prediction") + zeroifnull("effect")).alias("predicted")
        return scored.join(self.author_effects, "user_id", "left").select(
            *df.columns, predicted
        )


def train_and_test(
    analytics_data: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on the rows before the cutoff, save the model in ``output_dir``, and reload it to score the rest.

    RMSE is reported against a baseline that always predicts the training mean. If the training set is empty, the
    prediction is zero engagement.
    """
    spark = analytics_data.sparkSession
    train_df, test_df = split_by_time(examples(analytics_data), cutoff)
    train_df, train_mean = materialize_with_metric(train_df, avg("actual"))
    if train_mean is None:
        scored = test_df.withColumn("predicted", lit(0.0))
    else:
        EngagementModel.fit(train_df).save(f"{output_dir}/model")
        scored = EngagementModel.load(spark, f"{output_dir}/model").predict(test_df)

    rmse_exprs = [
        sqrt(avg((col("actual") - pred) ** 2))
        for pred in (col("predicted"), train_mean or 0.0)
    ]
    predictions, metrics = files.write_with_metrics(
        scored.select("id", "actual", "predicted"),
        f"{output_dir}/predictions",
        count("*"),
        *rmse_exprs,
    )
    report(spark, output_dir, "root mean squared error", *metrics)
    return predictions


def engagement_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the actual and predicted log engagement of each analytics row at or after the cutoff."""
    analytics_data = files.load(spark, data_dir, "analytics_data")
    return train_and_test(
        analytics_data, cutoff, new_work_dir(spark, "engagement-model")
    )
