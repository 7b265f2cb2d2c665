"""Predefined queries that each apply one operator to an entire corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    try_element_at,
    zeroifnull,
)

from feedmill.llm import (
    byte_bpe,
    decontamination,
    licences,
    perspectives,
    quality,
    simhash,
)
from feedmill.llm.corpus import load
from feedmill.llm.suffix_tree import fit_tree, score_documents

QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, the one of ``n_folds`` folds that is excluded from training."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1).alias("held_out")
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the corpus labels, with the ``n_chars`` size bucket as its only metadata."""
    size_bucket = floor(log2(greatest("n_chars", lit(1))))
    train_labels = load(spark, data_dir, "labels").filter(~held_out(QUALITY_FOLDS))
    return quality.fit_quality(
        load(spark, data_dir, "documents"), train_labels, [size_bucket]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels for evaluation."""
    scores = quality.score_quality(
        load(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(QUALITY_FOLDS), "score", predicted)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the corpus, holding out a fifth of the documents."""
    docs = load(spark, data_dir, "documents")
    tree = fit_tree(docs.filter(~held_out(LANGUAGE_MODEL_FOLDS)))
    train_tokens = lit(tree.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, tree).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap with benchmark items, and which items match."""
    overlap = decontamination.compute_benchmark_overlap(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences declared in each document."""
    return licences.scan_licences(load(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for comparison with other tokenizers."""
    encoded = byte_bpe.encode(load(spark, data_dir, "documents"), round_trip=True)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("ends", lit(-1)))
        .cast("long")
        .alias("n_chars_covered"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, with a loss mask selecting that participant's turns."""
    return perspectives.rotate_perspectives(load(spark, data_dir, "conversations"))
