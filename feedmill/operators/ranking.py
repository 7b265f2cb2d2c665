"""Top-k and first/last-per-key operators. Each reduces its input before the shuffle, so skewed groups stay cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

Order = Sequence[Column | str]


def sort_key(order: Order) -> Column:
    """Combine columns into a single struct that sorts ascending, nulls first."""
    columns = [col(column) if isinstance(column, str) else column for column in order]
    return struct(
        *[column.alias(f"by_{index}") for index, column in enumerate(columns)]
    )


def build_descending_order(metric_col: str, name_col: str) -> list[Column]:
    """Build ascending sort keys that rank by ``metric_col`` descending, then ``name_col``, with nulls last in both."""
    return [
        col(metric_col).isNull(),
        -col(metric_col).cast("bigint"),
        col(name_col).isNull(),
        col(name_col),
    ]


def top_k(rows: DataFrame, k: int, order: Order) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order``, with a one-based ``position``."""
    entry = struct(sort_key(order).alias("rank"), struct(*rows.columns).alias("row"))
    top_rows = (
        rows.orderBy(*order)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_rows.select(posexplode("entries")).select(
        (col("pos") + 1).alias("position"), "col.row.*"
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], k: int, order: Order
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based ``position``.

    Spark plans this as a window group limit, so each task shuffles at most ``k`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= k)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row for each key in ascending ``order``."""
    return _select_row_per_key(rows, keys, order, min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the last row for each key in ascending ``order``."""
    return _select_row_per_key(rows, keys, order, max_by)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, agg_func
) -> DataFrame:
    non_key_cols = struct(*[name for name in rows.columns if name not in keys])
    selected = rows.groupBy(*keys).agg(
        agg_func(non_key_cols, sort_key(order)).alias("picked")
    )
    return selected.select(*keys, "picked.*").select(rows.columns)
