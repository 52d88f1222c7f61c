"""Projections, row filters and set operations over arbitrary tables.

All filters are native predicates, so Catalyst pushes what it can into the
Parquet scan and everything else stays in whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.functions import cells
from estatelab.operators.joins import join_small, materialize

INDEX_COLUMNS = ("_c0",)


def project_columns(df: DataFrame, keep=None, drop=()) -> DataFrame:
    """Keep the named columns in order, or all but ``drop`` (and a CSV index column)."""
    if keep is not None:
        return df.select(*[F.col(f"`{c}`") for c in keep])
    gone = set(drop) | set(INDEX_COLUMNS)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])


def cast_numeric(df: DataFrame, cols, dtype: str = "double") -> DataFrame:
    """Cast columns to a numeric type; text that is not a number becomes null."""
    return df.withColumns({c: F.expr(f"try_cast(`{c}` AS {dtype})") for c in cols})


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique (not consecutive) id, materialized so it never changes between actions."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def rows_with_missing(df: DataFrame, cols) -> DataFrame:
    """Rows with a null or NaN in any of ``cols``."""
    return df.where(cells.any_missing(df, cols))


def rows_with_negatives(df: DataFrame, cols) -> DataFrame:
    """Rows with a number strictly below zero in any of ``cols``.

    A plain OR of comparisons (null counts as false in a filter), so the
    Parquet scan receives the predicate and skips row groups with no
    negative values.
    """
    numeric = [c for c in cols if cells.is_numeric(df, c)]
    return df.where(cells.any_of([F.col(c) < 0 for c in numeric]))


def drop_missing_rows(df: DataFrame, cols) -> DataFrame:
    """Rows with no null or NaN in ``cols`` (the complement of ``rows_with_missing``)."""
    return df.where(~cells.any_missing(df, cols))


def split_by_validity(df: DataFrame, cols, flag: str = "valid") -> DataFrame:
    """Every row once, flagged valid when none of ``cols`` holds a bad cell."""
    return df.withColumn(flag, ~cells.any_bad(df, cols))


def lookup_by_id(df: DataFrame, id_col: str, ids: DataFrame, count_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose id occurs in ``ids`` (a one-column table of ids, repeats allowed).

    With ``count_col``, each row also carries how often its id occurs in
    ``ids``.  The id side is pre-aggregated to one row per id before the join,
    so a row is returned once however often its id occurs.
    """
    counts = ids.groupBy(F.col(id_col)).agg(F.count(F.lit(1)).alias(count_col or "__n"))
    out = join_small(df, counts, id_col, "inner")
    out = out.select(*df.columns, count_col) if count_col else out.select(*df.columns)
    return out


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag difference (each row of ``right`` removes one equal row of ``left``)."""
    return left.exceptAll(right)


def replace_cells(df: DataFrame, id_col: str, patches: DataFrame, cols) -> DataFrame:
    """Overwrite cells named by ``patches(id, column_name, new_value)``; other cells unchanged.

    Patches are pivoted to one row per id (one nullable column per patchable
    column) and left-joined, so every row of ``df`` stays, repeats included.
    When an id has several patches for one column the largest value wins;
    callers resolve competing patches beforehand.
    """
    wide = patches.groupBy(id_col).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("new_value"))).alias(f"__new_{c}") for c in cols])
    joined = join_small(df, wide, id_col, "left")
    return joined.select(*[
        F.coalesce(F.col(f"__new_{c}").cast(df.schema[c].dataType), F.col(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns])
