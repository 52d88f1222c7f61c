"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.operators.joins import materialize


def join_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i]; labels maps each member to the smallest of its set."""
    while len(a):
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(labels, b, a)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def connected(edges: DataFrame) -> DataFrame:
    """Map each node of the edges (a, b) to the smallest node it can reach, as (node, root).

    Alternates two steps until nothing changes: link each node's larger neighbours, then its
    smaller ones, to the smallest.  Every step keeps components and the number of steps grows
    with the logarithm of their size; a hub costs one row for each edge.  A root has no row.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = materialize(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionAll(least.select("a", F.col("least").alias("b"))).distinct())
