"""Category encoding: frequency-ranked codes for text columns.

A value's code is its 0-based rank within its column by descending row
count, ties by ascending code-point order (Spark compares strings by UTF-8
bytes, which is code-point order).  Values are compared exactly, so case,
space and Unicode variants get codes of their own.  Null gets no code.

This is the ordering of MLlib's ``StringIndexer(stringOrderType="frequencyDesc")``,
computed as a DataFrame so that the mapping is itself a table that can be
saved, inspected and joined, and so that null maps to a null code instead of
failing the fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.operators.joins import BROADCAST_BYTES, fits_broadcast, materialize
from estatelab.operators.ranking import numbered


def value_counts(df: DataFrame, cols) -> DataFrame:
    """(column_name, value, row_count) for every column and distinct value, null included.

    One scan: each row is unpivoted into its category cells and counted with a
    partial (map-side) aggregate, so a value held by a third of the rows costs
    one partial row per task before the shuffle.
    """
    cells = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols]))
    return (df.select(cells).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def category_codes(df: DataFrame, cols) -> DataFrame:
    """(column_name, value, code, row_count): the code map of each text column.

    Distinct values are ranked by ranges, so no task holds all values of a column.
    """
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    ranked = numbered(counts, ["column_name"], [F.desc("row_count"), F.asc("value")], "code")
    return ranked.select("column_name", "value", F.col("code").cast("double").alias("code"), "row_count")


def apply_codes(df: DataFrame, codes: DataFrame, cols, suffix: str = "_indexed",
                max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add ``<col><suffix>`` holding each row's code; null or unknown values get null.

    The code map is materialized and measured; when it is within the broadcast
    limit every join is a broadcast hash join and no listing row is shuffled.
    """
    codes = materialize(codes.select("column_name", "value", "code"))
    small = fits_broadcast(codes, max_bytes)
    out = df
    for c in cols:
        side = (codes.where(F.col("column_name") == c)
                .select(F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"{c}{suffix}")))
        if small:
            side = F.broadcast(side)
        out = out.join(side, F.col(c) == F.col(f"__v_{c}"), "left").drop(f"__v_{c}")
    return out
