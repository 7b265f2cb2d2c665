"""Suggest one of the most popular hashtags from a post's words, using a naive Bayes classifier."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, count, desc, lit

from feedmill.functions.text import extract_words
from feedmill.models.evaluation import (
    DEFAULT_CUTOFF,
    report,
    split_by_time,
    get_tagged_posts,
)
from feedmill.runtime import new_work_dir
from feedmill.sources import files

NUM_CLASSES = 20
NUM_WORD_FEATURES = 1 << 14
SMOOTHING = 0.1


def _with_features(posts: DataFrame) -> DataFrame:
    """Add binary bag-of-words features. Hashtags are excluded to avoid label leakage."""
    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_WORD_FEATURES,
        binary=True,
    )
    return hasher.transform(posts.withColumn("words", extract_words(col("text"))))


def get_top_tags(posts: DataFrame, limit: int) -> list[str]:
    """Return the most used tags in descending order of frequency."""
    return [
        row.tag
        for row in posts.groupBy("tag")
        .count()
        .orderBy(desc("count"), "tag")
        .take(limit)
    ]


@dataclass(frozen=True)
class TagSuggester:
    classifier: NaiveBayesModel
    names: IndexToString

    @classmethod
    def fit(cls, posts: DataFrame, tags: list[str]) -> TagSuggester:
        label = array_position(lit(tags), col("tag")) - 1
        labelled = posts.filter(col("tag").isin(tags)).withColumn(
            "label", label.cast("double")
        )
        label_converter = IndexToString(
            inputCol="prediction", outputCol="suggested_tag", labels=tags
        )
        return cls(
            NaiveBayes(smoothing=SMOOTHING).fit(_with_features(labelled)),
            label_converter,
        )

    @classmethod
    def load(cls, path: str) -> TagSuggester:
        return cls(
            NaiveBayesModel.load(f"{path}/classifier"),
            IndexToString.load(f"{path}/names"),
        )

    def save(self, path: str) -> None:
        self.classifier.save(f"{path}/classifier")
        self.names.save(f"{path}/names")

    def suggest(self, posts: DataFrame) -> DataFrame:
        predictions = self.names.transform(
            self.classifier.transform(_with_features(posts))
        )
        return predictions.select(*posts.columns, "suggested_tag")


def train_and_test(
    raw_tweets: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on the posts before the cutoff, save the model in ``output_dir``, and reload it to score the rest.

    Only posts whose actual tag is one of the classes are evaluated. Accuracy is reported against a majority-class
    baseline that always suggests the most used tag.
    """
    train_df, holdout_df = split_by_time(
        get_tagged_posts(raw_tweets.dropna(subset="text")), cutoff
    )
    tags = get_top_tags(train_df, NUM_CLASSES)
    test_df = holdout_df.filter(col("tag").isin(tags))
    if not tags:
        return test_df.select(
            "id_str", col("tag").alias("actual_tag"), col("tag").alias("suggested_tag")
        )

    TagSuggester.fit(train_df, tags).save(f"{output_dir}/model")
    predictions = TagSuggester.load(f"{output_dir}/model").suggest(test_df)
    accuracy_exprs = [
        avg((col("actual_tag") == pred).cast("int"))
        for pred in (col("suggested_tag"), tags[0])
    ]
    suggestions, metrics = files.write_with_metrics(
        predictions.select("id_str", col("tag").alias("actual_tag"), "suggested_tag"),
        f"{output_dir}/suggestions",
        count("*"),
        *accuracy_exprs,
    )
    report(raw_tweets.sparkSession, output_dir, "accuracy", *metrics)
    return suggestions


def hashtag_suggestion(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the actual and suggested tag of each post at or after the cutoff that has one of the top tags."""
    return train_and_test(
        files.load(spark, data_dir, "raw_tweets"),
        cutoff,
        new_work_dir(spark, "tag-model"),
    )
