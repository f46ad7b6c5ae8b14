"""Shared helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def zero_if_missing(number: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(F.nanvl(number, F.lit(0.0)), F.lit(0.0))


def is_finite(number: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above every number."""
    return F.abs(number) < float("inf")


def record(**fields: object) -> Column:
    """Build a struct from the given fields, converting Python values to literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct."""
    return F.inline(F.array(*structs))


def aggregate_to_rows(
    df: DataFrame, agg_structs: Iterable[Column], *keys: str
) -> DataFrame:
    """Aggregate by `keys` in a single pass, returning one row per group and aggregate struct.

    Without keys, rows are returned even for empty input, so reports can show zeros.
    """
    aggregated_df = df.groupBy(*keys).agg(F.array(*agg_structs).alias("_rows"))
    return aggregated_df.select(*keys, F.inline("_rows"))
