"""Cell validity expressions.

A cell is *missing* when it is null, or NaN for floating-point columns.  A
cell is *negative* when it is a number strictly below zero; zero is valid and
NaN is not negative (Spark orders NaN above every number, so ``NaN < 0`` is
false).  A *bad* cell is missing or negative.  Every expression here is a
native Spark expression, so validity checks stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

FLOATING = (DoubleType, FloatType)


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(_dtype(df, name), NumericType)


def missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(_dtype(df, name), FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def negative(df: DataFrame, name: str) -> Column:
    """True when a numeric cell is below zero; never null."""
    if not is_numeric(df, name):
        return F.lit(False)
    return F.coalesce(F.col(name) < 0, F.lit(False))


def bad(df: DataFrame, name: str) -> Column:
    """True when the cell is missing or negative."""
    return missing(df, name) | negative(df, name)


def any_of(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def all_of(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def count_true(conditions: list[Column]) -> Column:
    """Number of true conditions in a row, as an integer expression."""
    if not conditions:
        return F.lit(0)
    return reduce(lambda a, b: a + b, [c.cast("int") for c in conditions])


def any_bad(df: DataFrame, names) -> Column:
    return any_of([bad(df, n) for n in names])


def any_missing(df: DataFrame, names) -> Column:
    return any_of([missing(df, n) for n in names])


def any_negative(df: DataFrame, names) -> Column:
    return any_of([negative(df, n) for n in names])


def nan_to_null(name: str) -> Column:
    """The cell as a double, with NaN mapped to null."""
    c = F.col(name).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def null_to_nan(name: str) -> Column:
    """The cell as a double, with null mapped to NaN (vector semantics)."""
    return F.coalesce(F.col(name).cast("double"), F.lit(float("nan")))
