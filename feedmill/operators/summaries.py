"""Grouped counts, sums and means, defined once for both the batch and the streaming reports.

A summary is computed from *partial aggregates*: row counts, sums and non-null counts. These are additive:
summing the partials of two sets of rows gives the partials of their union. A stream can therefore update a
summary incrementally without rereading its history, and the result does not depend on batch boundaries.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, try_divide, when, zeroifnull

from feedmill.runtime import materialize_with_metric


@dataclass(frozen=True)
class RowCount:
    """The number of rows."""

    type: ClassVar = "bigint"

    def partials(self) -> dict[str, Column]:
        return {"row_count": count("*")}

    def result(self) -> Column:
        return zeroifnull("row_count")


@dataclass(frozen=True)
class Total:
    """The sum of an integer column, or null if it has no non-null values."""

    column: str
    type: ClassVar = "bigint"

    def partials(self) -> dict[str, Column]:
        return {f"{self.column}_sum": F.sum(self.column)}

    def result(self) -> Column:
        return col(f"{self.column}_sum")


@dataclass(frozen=True)
class Mean:
    """The mean of an integer column, or null if it has no non-null values."""

    column: str
    type: ClassVar = "double"

    def partials(self) -> dict[str, Column]:
        return {
            f"{self.column}_sum": F.sum(self.column),
            f"{self.column}_count": count(self.column),
        }

    def result(self) -> Column:
        return try_divide(f"{self.column}_sum", f"{self.column}_count")


@dataclass(frozen=True)
class Summary:
    """Named measures grouped by ``keys``. Keys are matched exactly, and null forms its own group."""

    keys: tuple[str, ...]
    measures: Mapping[str, RowCount | Total | Mean]

    @property
    def inputs(self) -> set[str]:
        """The input columns required by the summary."""
        measure_cols = [
            measure.column
            for measure in self.measures.values()
            if not isinstance(measure, RowCount)
        ]
        return {*self.keys, *measure_cols}

    def parts(self) -> dict[str, Column]:
        """Return the partial aggregate expressions by name. All produce 64-bit numbers."""
        return {
            name: expr
            for measure in self.measures.values()
            for name, expr in measure.partials().items()
        }

    def of(self, df: DataFrame) -> DataFrame:
        return self.finish(self.partials(df))

    def partials(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[expr.alias(name) for name, expr in self.parts().items()]
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge unioned partial aggregates into one row per group."""
        partial_cols = [name for name in partials_df.columns if name not in self.keys]
        return partials_df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in partial_cols]
        )

    def finish(self, partials_df: DataFrame) -> DataFrame:
        result_cols = [
            measure.result().alias(name) for name, measure in self.measures.items()
        ]
        return partials_df.select(*self.keys, *result_cols)


def compute_summaries(
    df: DataFrame, summaries: Sequence[Summary]
) -> tuple[list[DataFrame], int]:
    """Compute several summaries in one scan using grouping sets, and return them with the input row count."""
    keys = list(dict.fromkeys(key for summary in summaries for key in summary.keys))
    agg_exprs = ChainMap(
        RowCount().partials(), *[summary.parts() for summary in summaries]
    )

    def in_grouping_set(summary: Summary) -> Column:
        return col("level") == sum(
            1 << bit
            for bit, key in enumerate(reversed(keys))
            if key not in summary.keys
        )

    grouped = df.groupingSets([summary.keys for summary in summaries], *keys)
    partials_df, row_count = materialize_with_metric(
        grouped.agg(
            grouping_id().alias("level"),
            *[expr.alias(name) for name, expr in agg_exprs.items()],
        ),
        F.sum(when(in_grouping_set(summaries[0]), col("row_count"))),
    )
    return [
        summary.finish(partials_df.filter(in_grouping_set(summary)))
        for summary in summaries
    ], row_count or 0
