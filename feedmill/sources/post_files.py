"""Read and parse exported post files, each containing one JSON array of nested posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    substring_index,
    url_decode,
    when,
)

from feedmill.functions import json_text
from feedmill.operators.columns import with_pushdown_barrier, union_by_name
from feedmill.runtime import new_work_dir
from feedmill.schemas import POST_SCHEMA, POST_FILE_SCHEMA
from feedmill.sources.files import read_parquet

# A row group is the smallest split of a Parquet file that a task can read.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per exported file, with columns ``file_name``, ``written_at`` and ``body``.

    ``path`` is a JSON file, a directory of JSON files, or a ``.parquet`` dataset with one row per file.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, POST_FILE_SCHEMA)
    binary_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(path)
    )
    exports = binary_files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("written_at"),
        col("content").cast("string").alias("body"),
    )
    # Spark lists zero-byte files but returns no rows for them, which would let a failed export go unnoticed.
    empty_files = _list_file_names(binary_files).join(exports, "file_name", "left_anti")
    return union_by_name([exports, empty_files.withColumn("body", lit(""))])


def _list_file_names(df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each input file of ``df``. Spark's file listing is converted within the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = spark._jsparkSession.createDataset(
        jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq(),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    encoded_name = replace(substring_index("value", "/", -1), lit("+"), lit("%2B"))
    return DataFrame(uris.toDF(), spark).select(
        url_decode(encoded_name).alias("file_name")
    )


def split_files(exports: DataFrame) -> DataFrame:
    """Explode each file into its array elements and materialize them in the shared directory.

    Each row has ``file_name``, ``written_at``, the file's ``size_bytes``, a 1-based ``position`` and the JSON text in
    ``element``. A file without elements yields one row with a null position. If it is not a well-formed array,
    ``broken`` is true and ``body`` retains its text. Only this step is limited to one task per file: the materialized
    elements of a large file are read and parsed in parallel.
    """
    is_malformed = col("elements").isNull()
    arrays = with_pushdown_barrier(
        exports, "elements", json_text.extract_array_objects(col("body"))
    ).select(
        "file_name",
        "written_at",
        octet_length("body").cast("bigint").alias("size_bytes"),
        is_malformed.alias("broken"),
        when(is_malformed, col("body")).alias("body"),
        "elements",
    )
    elements = arrays.select(
        "*", posexplode_outer("elements").alias("position", "element")
    ).drop("elements")
    elements = elements.withColumn("position", col("position") + 1)
    path = new_work_dir(exports.sparkSession, "elements")
    elements.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return read_parquet(exports.sparkSession, path, elements.schema)


def parse_posts(elements: DataFrame) -> DataFrame:
    """Add parsed post columns to the output of :func:`split_files`. Non-object elements yield all-null posts."""
    parsed = with_pushdown_barrier(
        elements, "parsed", json_text.parse_object(col("element"), POST_SCHEMA)
    )
    posts = with_pushdown_barrier(
        parsed, "post", json_text.fields(col("element"), col("parsed"), POST_SCHEMA)
    )
    return posts.select(*elements.columns, "post.*")


def broken_files(elements: DataFrame) -> DataFrame:
    """Filter the output of :func:`split_files` to files that are truncated, blank or not a JSON array."""
    return elements.filter("broken").select(POST_FILE_SCHEMA.fieldNames())


def flattened_post_columns() -> list[Column | str]:
    """Return the post columns with the nested ``user`` struct flattened."""
    return [
        "id_str",
        "text",
        "created_at",
        "hashtags",
        col("user").isNotNull().alias("has_user"),
        col("user.id_str").alias("user_id"),
        "user.screen_name",
        "user.name",
        "user.followers_count",
        "user.location",
        "retweet_count",
        "favorite_count",
        "lang",
    ]


def write_json_lines(posts: DataFrame, folder: str) -> None:
    """Export nested posts as JSON Lines. Unlike a JSON array, this format is splittable for parallel reads."""
    posts.select(POST_SCHEMA.fieldNames()).write.json(
        folder, ignoreNullFields=False, lineSep="\n"
    )


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_json_lines`, failing on any line that does not match the schema."""
    return spark.read.json(folder, schema=POST_SCHEMA, mode="FAILFAST", lineSep="\n")
