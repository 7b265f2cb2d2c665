"""Helpers for loading corpus datasets and joining results back to documents without shuffling their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct

from feedmill.operators.keys import BROADCAST_LIMIT_BYTES
from feedmill.runtime import materialize_with_metric
from feedmill.sources import files

BYTES_PER_JOINED_ROW = 96


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a dataset from a corpus directory.

    The available datasets are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
    ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
    """
    return files.read_parquet(spark, files.dataset_path(data_dir, name))


def document_key(docs: DataFrame) -> Column:
    """Build a null-safe join key from the document id and a hash of its text. Duplicate rows share the same key."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.hash(docs["text"]).alias("version"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document key, aliased as ``doc``, and its ``text``."""
    return docs.select(document_key(docs).alias("doc"), "text")


def prepare_join_side(rows: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize ``rows`` for a join, adding a broadcast hint if their estimated size is within the limit."""
    materialized_df, size_bytes = materialize_with_metric(
        rows, F.sum(lit(payload_bytes) + BYTES_PER_JOINED_ROW)
    )
    return (
        broadcast(materialized_df)
        if (size_bytes or 0) <= BROADCAST_LIMIT_BYTES
        else materialized_df
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the documents whose key appears in the ``doc`` column of ``excluded_df``."""
    keys = prepare_join_side(excluded_df.select("doc"))
    return docs.join(keys, document_key(docs) == keys["doc"], "left_anti")
