"""Helpers for applying vectorized functions to a DataFrame in size-bounded Arrow batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEBIBYTE = 1 << 20
BYTES_PER_ROW = 64
BYTES_PER_LIST_ITEM = 8
REUSED_MEMORY_BYTES = 24 * MEBIBYTE

BatchFunction = Callable[[pa.RecordBatch], Sequence[Any]]


def map_slices(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    passthrough_columns: Iterable[str] = (),
    slice_bytes: int = MEBIBYTE,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` to compute the columns of ``schema``.

    A slice holds at most ``slice_bytes`` plus one row, which bounds task memory. If ``func`` returns one value per
    row, the input columns in ``passthrough_columns`` can be prepended to the output; a computed column replaces a
    passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(computed_schema).types
    retained_names = [
        name
        for name in passthrough_columns
        if name.lower() not in computed_schema.names
    ]
    output_names = [*retained_names, *computed_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Once glibc has freed a block this large, it reuses smaller ones instead of mapping new pages for each array.
        np.empty(REUSED_MEMORY_BYTES, np.uint8)
        for batch in batches:
            for batch_slice in _iter_slices(batch, slice_bytes):
                columns = [
                    _to_arrow_array(values, arrow_type)
                    for values, arrow_type in zip(
                        func(batch_slice), arrow_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [*batch_slice.select(retained_names).columns, *columns],
                    names=output_names,
                )
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        process_batches,
        StructType(
            [*(df.schema[name] for name in retained_names), *computed_schema]
        ).toNullable(),
    )


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _iter_slices(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_bytes = np.full(len(batch), BYTES_PER_ROW)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_bytes += (
                BYTES_PER_LIST_ITEM * column.value_lengths().fill_null(0).to_numpy()
            )
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(row_bytes) - row_bytes) // slice_bytes, prepend=-1)
    )
    for start, stop in pairwise([*slice_starts.tolist(), len(batch)]):
        yield batch.slice(start, stop - start)
