"""Helpers for Hadoop-compatible file systems and the Parquet datasets in a data directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedmill.schemas import DATASET_SCHEMAS

# Each append to a table is written to a subdirectory with this prefix.
BATCH_PREFIX = "batch="


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker from a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory for intermediate tables, and delete only that directory on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern. They are fetched as one string to avoid a JVM call per path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    return (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
        if paths
        else []
    )


def finished_outputs(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the names of the subdirectories that have a ``_SUCCESS`` marker."""
    return [
        marker.split("/")[-2]
        for marker in _glob_paths(spark, f"{folder}/{prefix}*/_SUCCESS")
    ]


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the data files under ``path``. Files are listed, not opened."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.agg(F.sum("length")).first()[0] or 0


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Recursively read all Parquet files at ``path``."""
    reader = spark.read.option("recursiveFileLookup", True)
    return (reader if schema is None else reader.schema(schema)).parquet(path)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Like :func:`read_parquet`, but skip uncommitted batches from in-progress or failed writes."""
    # Read the markers first, because a batch that commits during file listing may be only partially listed.
    committed_batches = set(finished_outputs(spark, path, BATCH_PREFIX))
    df = read_parquet(spark, path, schema)
    for batch_dir in _glob_paths(spark, f"{path}/{BATCH_PREFIX}*"):
        if (name := batch_dir.rpartition("/")[2]) not in committed_batches:
            df = df.filter(~in_subfolder(name))
    return df


def in_subfolder(name: str) -> Column:
    """Build a predicate for rows read from the named subdirectory. Filtering on it prunes non-matching files."""
    return col("_metadata.file_path").contains(f"/{name}/")


def write(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``rows`` as Parquet and read them back. By default, fail if the path already exists."""
    rows.write.mode(mode).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_with_metrics(
    rows: DataFrame, path: str, *metrics: Column, mode: str = "errorifexists"
) -> tuple[DataFrame, list[Any]]:
    """Like :func:`write`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    by_name = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    written = write(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in by_name.items()]
        ),
        path,
        mode,
    )
    return written, [observation.get[name] for name in by_name]


def dataset_path(data_dir: str, name: str) -> str:
    """Return the dataset's path, ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a dataset from ``data_dir`` with its declared schema."""
    return read_table(spark, dataset_path(data_dir, name), DATASET_SCHEMAS[name])
