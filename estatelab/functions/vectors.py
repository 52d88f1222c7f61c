"""Cosine similarity as native Spark expressions.

Scores are null (never NaN and never an error under ANSI mode) when a vector
has a null or NaN element or a zero length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def cosine_columns(left: list[Column], right: list[Column]) -> Column:
    """Cosine of two equally long lists of numeric column expressions."""
    if len(left) != len(right) or not left:
        raise ValueError("cosine needs two non-empty vectors of equal length")
    lx = [c.cast("double") for c in left]
    rx = [c.cast("double") for c in right]
    dot = _sum([a * b for a, b in zip(lx, rx)])
    ln = F.sqrt(_sum([a * a for a in lx]))
    rn = F.sqrt(_sum([b * b for b in rx]))
    undefined = [c.isNull() | F.isnan(c) for c in lx + rx]
    bad = reduce(lambda a, b: a | b, undefined)
    denom = ln * rn
    return F.when(bad | (denom == 0), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot / denom)))


def cosine_to_constant(cols: list[Column], query: list[float]) -> Column:
    """Cosine of each row's vector with one constant query vector."""
    return cosine_columns(cols, [F.lit(float(q)) for q in query])


def cosine_arrays(left: Column, right: Column) -> Column:
    """Cosine of two array<double> columns of equal length (higher-order functions)."""
    pairs = F.arrays_zip(left.alias("a"), right.alias("b"))
    dot = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + p["a"] * p["b"])
    ln = F.sqrt(F.aggregate(left, F.lit(0.0), lambda acc, v: acc + v * v))
    rn = F.sqrt(F.aggregate(right, F.lit(0.0), lambda acc, v: acc + v * v))
    has_bad = F.exists(F.concat(left, right), lambda v: v.isNull() | F.isnan(v))
    denom = ln * rn
    return (F.when(left.isNull() | right.isNull() | (F.size(left) != F.size(right)), F.lit(None).cast("double"))
            .when(has_bad | (denom == 0), F.lit(None).cast("double"))
            .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot / denom))))
