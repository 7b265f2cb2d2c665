"""The warehouse interface that jobs read and write through, and its Parquet-backed implementation."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from feedmill.runtime import map_concurrently, create_small_dataframe, new_work_dir
from feedmill.schemas import WAREHOUSE_TABLES, Table
from feedmill.sources import files


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


class Warehouse(ABC):
    """A set of named tables. Each table is expected to have a single writer at a time."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def ensure(self, tables: Iterable[Table] = WAREHOUSE_TABLES) -> None:
        """Create any missing tables, leaving existing tables and their data unchanged."""
        missing_tables = [table for table in tables if not self.exists(table.name)]
        map_concurrently(self.spark, missing_tables, self._create)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table by its definition or by name."""
        name = table if isinstance(table, str) else table.name
        if not self.exists(name):
            raise MissingTableError(f"The warehouse has no table {name}.")
        return self._read(name, None if isinstance(table, str) else table)

    def fill_once(self, table: Table, df: DataFrame, batch_id: str) -> None:
        """Like :meth:`append_once`, but fail if the table contains rows from outside this batch."""
        if self.read(table).count() != (self.batch_rows(table, batch_id) or 0):
            raise FileExistsError(
                f"The table {table.name} is to be filled anew, but it has other rows."
            )
        self.append_once(table, df, batch_id)

    def watch_size(self, table: Table) -> Callable[[], tuple[int, int]]:
        """Return a function that reports the table's row count as of now and as of the time it is called."""
        initial_count = self.read(table).count()
        return lambda: (initial_count, self.read(table).count())

    @abstractmethod
    def exists(self, name: str) -> bool: ...

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""

    @abstractmethod
    def append_once(self, table: Table, df: DataFrame, batch_id: str) -> int:
        """Append a batch idempotently and return its row count. Retries with the same id add no duplicates."""

    @abstractmethod
    def batch_rows(self, table: Table, batch_id: str) -> int | None:
        """Return the number of rows a batch appended, or None if it has not been committed."""

    @abstractmethod
    def stored_keys(self, table: Table, batch_id: str) -> DataFrame:
        """Return the table's keys, excluding any written by a failed attempt at ``batch_id``."""

    @abstractmethod
    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with ``df`` and return the rows as stored."""

    @abstractmethod
    def size_bytes(self, name: str) -> int:
        """Return the table's storage size in bytes."""

    @abstractmethod
    def _create(self, table: Table) -> None: ...

    @abstractmethod
    def _read(self, name: str, table: Table | None) -> DataFrame: ...


class FolderWarehouse(Warehouse):
    """A warehouse that stores tables as Parquet datasets in a data directory.

    Each append is written to its own subdirectory, which is visible to readers only once committed.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self.data_dir = data_dir

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> FolderWarehouse:
        """Create an empty warehouse in a new work directory."""
        return cls(spark, new_work_dir(spark, label))

    def path(self, name: str) -> str:
        return files.dataset_path(self.data_dir, name)

    def batch_path(self, name: str, batch_id: str) -> str:
        return f"{self.path(name)}/{files.BATCH_PREFIX}{batch_id}"

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def append(self, table: Table, df: DataFrame) -> None:
        self.append_once(table, df, uuid.uuid4().hex)

    def append_once(self, table: Table, df: DataFrame, batch_id: str) -> int:
        if (committed_count := self.batch_rows(table, batch_id)) is not None:
            return committed_count
        batch_dir = self.batch_path(table.name, batch_id)
        df = _conform_to_schema(table, df)
        if partition_col := table.partitioned_by:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            df.hint("rebalance", partition_col).write.partitionBy(partition_col).mode(
                "overwrite"
            ).parquet(batch_dir)
            return self.batch_rows(table, batch_id)
        _, (written_count,) = files.write_with_metrics(
            df, batch_dir, count("*"), mode="overwrite"
        )
        return written_count

    def batch_rows(self, table: Table, batch_id: str) -> int | None:
        batch_dir = self.batch_path(table.name, batch_id)
        if not files.is_write_complete(self.spark, batch_dir):
            return None
        return files.read_parquet(self.spark, batch_dir, table.schema).count()

    def watch_size(self, table: Table) -> Callable[[], tuple[int, int]]:
        """Track both row counts by counting old and new files once each, since appends never modify existing files."""
        path = self.path(table.name)
        snapshot = self.read(table)
        initial_batches = set(
            files.finished_outputs(self.spark, path, files.BATCH_PREFIX)
        )

        def get_row_counts() -> tuple[int, int]:
            new_batches = (
                set(files.finished_outputs(self.spark, path, files.BATCH_PREFIX))
                - initial_batches
            )
            reader = self.spark.read.schema(table.schema).option(
                "recursiveFileLookup", True
            )
            added_count = (
                reader.parquet(*[f"{path}/{batch}" for batch in new_batches]).count()
                if new_batches
                else 0
            )
            initial_count = snapshot.count()
            return initial_count, initial_count + added_count

        return get_row_counts

    def stored_keys(self, table: Table, batch_id: str) -> DataFrame:
        return self.read(table).filter(~self.came_with(batch_id)).select(table.key)

    @staticmethod
    def came_with(batch_id: str) -> Column:
        """Build a predicate for rows read from this warehouse that were appended by the given batch."""
        return files.in_subfolder(f"{files.BATCH_PREFIX}{batch_id}")

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        return files.write(df, self.path(name), mode="overwrite")

    def size_bytes(self, name: str) -> int:
        return files.size_bytes(self.spark, self.path(name))

    def _create(self, table: Table) -> None:
        empty_df = self.spark.range(0).select(
            *[lit(None).alias(name) for name in table.columns]
        )
        _conform_to_schema(table, empty_df).write.parquet(
            f"{self.path(table.name)}/schema"
        )

    def _read(self, name: str, table: Table | None) -> DataFrame:
        path = self.path(name)
        if not (table and table.partitioned_by):
            return files.read_table(self.spark, path, table.schema if table else None)
        batch_dirs = [
            f"{path}/{batch}"
            for batch in files.finished_outputs(self.spark, path, files.BATCH_PREFIX)
        ]
        if not batch_dirs:
            return create_small_dataframe(self.spark, [], table.schema)
        reader = self.spark.read.schema(table.schema).option("basePath", path)
        return reader.parquet(*batch_dirs).select(table.columns)


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select and cast the table's columns in schema order, marking the primary key in the column metadata."""
    return df.select(
        *[
            col(field.name)
            .cast(field.type)
            .alias(field.name, metadata={"is_key": field.name == table.key})
            for field in table.fields
        ]
    )


def copy_tables(
    source: Warehouse,
    target: Warehouse,
    tables: Sequence[Table] = WAREHOUSE_TABLES,
    sort_by_key: bool = False,
) -> None:
    """Copy the given tables to another warehouse. A rerun copies only the tables that did not complete.

    ``sort_by_key`` compacts the many small files of a long-running ingest into a few large ones with
    non-overlapping key ranges, so that the ingest's key lookups can skip most files.
    """
    source_dfs = {table: source.read(table) for table in tables}
    if sort_by_key:
        source_dfs = {table: df.orderBy(table.key) for table, df in source_dfs.items()}
    target.ensure(tables)
    map_concurrently(
        target.spark,
        tables,
        lambda table: target.append_once(table, source_dfs[table], "initial-copy"),
    )
