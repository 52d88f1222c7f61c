"""Distributed ranks of values within groups.

``ranked_values`` turns value counts into rank positions without running a
window over all values of a group in one task.  Values are first cut into
range buckets at approximate quantiles of the distinct values (a bounded
array per group, broadcast).  A window inside each (group, bucket) gives
in-bucket running counts; bucket totals (groups x buckets rows, a proven
bound) give the offsets.  Work and the largest sort are therefore about
``distinct values / buckets`` per task.

``numbered`` numbers the rows of each group in any order, with the rows dealt
out by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelab.operators.joins import materialize

DEFAULT_BUCKETS = 64


def ranked_values(counts: DataFrame, group_cols, value_col: str, count_col: str,
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add rank positions to a table of value counts (one row per group and value).

    Adds ``below`` (rows of the group with a smaller value), ``dense``
    (0-based dense rank of the value), ``total`` (rows of the group) and
    ``distinct`` (distinct values of the group).
    """
    g = list(group_cols)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*g).agg(
        F.percentile_approx(value_col, probs, 1000).alias("__bounds"))
    v = F.col(value_col)
    b = counts.join(F.broadcast(bounds), g).withColumn(
        "__bucket", F.size(F.filter("__bounds", lambda x: x < v))).drop("__bounds")
    within = Window.partitionBy(*g, "__bucket").orderBy(value_col)
    b = (b.withColumn("__below_in", F.coalesce(
            F.sum(count_col).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
         .withColumn("__dense_in", F.row_number().over(within) - 1))
    tot = b.groupBy(*g, "__bucket").agg(F.sum(count_col).alias("__bc"),
                                        F.count(F.lit(1)).alias("__bd"))
    across = Window.partitionBy(*g).orderBy("__bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    tot = (tot.withColumn("__off", F.coalesce(F.sum("__bc").over(before), F.lit(0)))
           .withColumn("__doff", F.coalesce(F.sum("__bd").over(before), F.lit(0)))
           .withColumn("total", F.sum("__bc").over(whole))
           .withColumn("distinct", F.sum("__bd").over(whole)))
    out = b.join(F.broadcast(tot), g + ["__bucket"])
    return out.select(*counts.columns,
                      (F.col("__off") + F.col("__below_in")).alias("below"),
                      (F.col("__doff") + F.col("__dense_in")).alias("dense"),
                      "total", "distinct")


def numbered(df: DataFrame, group_cols, order, name: str = "place") -> DataFrame:
    """Number each group's rows from 0 in the given order (sort expressions), without bringing a group into one task.

    Rows are sorted by range over all tasks.  A row's number is its place within its task plus
    the group's rows in earlier tasks; one row per task and group holds these sums.
    """
    g = list(group_cols)
    ordered = df.repartitionByRange(*g, *order).sortWithinPartitions(*g, *order)
    placed = materialize(ordered.withColumn("__place", F.monotonically_increasing_id()))
    task = F.shiftright("__place", 33)  # the upper bits number the tasks, the lower ones the rows of each
    starts = placed.groupBy(*g, task.alias("__task")).agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(*g).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*g, "__task", (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    return placed.withColumn("__task", task).join(F.broadcast(starts), [*g, "__task"]).select(*df.columns, (F.col("__place") + F.col("__shift")).alias(name))
