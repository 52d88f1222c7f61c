"""Column statistics and z-score standardization.

Statistics are one aggregate over the table (mean and sample standard
deviation per column, with NaN treated as missing).  Only the per-column
numbers reach the driver; they are applied as literals, so scaling is a
projection inside whole-stage codegen with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.functions.cells import nan_to_null


@dataclass(frozen=True)
class ColumnStats:
    """Mean and sample deviation of one column over ``n`` non-missing values."""
    n: int
    mean: float | None
    stddev: float | None

    @property
    def scalable(self) -> bool:
        return self.stddev is not None and self.stddev != 0.0 and self.stddev == self.stddev


def stats_frame(df: DataFrame, cols) -> DataFrame:
    """(column_name, n, mean, stddev) in one pass; stddev is the sample one (n - 1).

    mean is null when n is 0 and stddev when n is below 2.
    """
    aggs = []
    for c in cols:
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"n__{c}"), F.avg(v).alias(f"m__{c}"),
                 F.stddev_samp(v).alias(f"s__{c}")]
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("n"),
                 F.col(f"m__{c}").alias("mean"),
                 F.when(F.col(f"n__{c}") >= 2, F.col(f"s__{c}")).alias("stddev"))
        for c in cols]))
    return wide.select(rows)


def collect_stats(df: DataFrame, cols) -> dict[str, ColumnStats]:
    """Per-column statistics on the driver: one small row per column."""
    return {r["column_name"]: ColumnStats(int(r["n"]), r["mean"], r["stddev"])
            for r in stats_frame(df, cols).collect()}


def zscore(col: str, stats: ColumnStats):
    """(value - mean) / stddev; null for null or NaN values and for unusable deviations."""
    if not stats.scalable:
        return F.lit(None).cast("double")
    return (nan_to_null(col) - F.lit(stats.mean)) / F.lit(stats.stddev)


def standardize(df: DataFrame, cols, stats: dict[str, ColumnStats], suffix: str = "_norm") -> DataFrame:
    """Add ``<col><suffix>`` z-scores using precomputed statistics."""
    return df.withColumns({f"{c}{suffix}": zscore(c, stats[c]) for c in cols})


def standardize_train_test(train: DataFrame, test: DataFrame, cols, suffix: str = "_norm"):
    """Scale both tables with statistics taken from ``train`` only."""
    stats = collect_stats(train, cols)
    return standardize(train, cols, stats, suffix), standardize(test, cols, stats, suffix), stats
