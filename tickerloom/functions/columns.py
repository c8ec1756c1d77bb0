"""Helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit, transform, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a nested Python value, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it exactly once per row.

    Catalyst inlines a plain alias into each filter or lambda that references it, but never
    inlines through a generator.
    """
    return explode(array(expression))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def is_finite(column: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    value = as_column(column)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(column: ColumnOrName) -> Column:
    return when(is_finite(column), as_column(column))
