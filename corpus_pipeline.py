"""Convert raw documents to token ids: quality filtering, near and substring dedup, decontamination, tokenization.

Each stage reads the previous stage's output, which is written to storage before the next stage starts, so a lost
executor costs at most part of one stage. Every stage except the last preserves its input columns, regardless of
their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, zeroifnull

from feedmill.llm import byte_bpe, decontamination, quality, repeated_passages, simhash
from feedmill.llm.corpus import load
from feedmill.llm.queries import quality_model
from feedmill.runtime import new_work_dir
from feedmill.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the classifier trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return quality.drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, drop rows left empty, and recompute ``n_chars``.

    Texts that were already null or empty are kept with ``n_chars`` 0. Duplicate rows are trimmed identically.
    """
    return repeated_passages.drop_passages(docs).withColumn(
        "n_chars", zeroifnull(length("text")).cast("long")
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing text from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids`` and flag whether they decode back to its text. Null text yields no tokens."""
    encoded = byte_bpe.encode(
        docs, offsets=False, round_trip=True, keep=["doc_id", "lang", "source", "text"]
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = load(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = files.write(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
