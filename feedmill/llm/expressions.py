"""Helpers for operators that are written as array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct from the named fields. Field order determines how the structs sort."""
    return struct(*[value.alias(name) for name, value in fields.items()])
