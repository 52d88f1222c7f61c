"""Joins against small derived tables, broadcast only behind a size check.

Lookup tables in these jobs (category codes, per-group means, name maps) are
aggregates whose size follows the number of distinct keys, not the number of
rows.  That is usually small, but nothing in the data promises it, so the
size in bytes is measured before the side is broadcast.  Above the limit the
join falls back to a shuffle join, where AQE's skew handling splits hot keys.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.session import checkpoint_root

# Size of a lookup side that may be broadcast to every executor.
BROADCAST_BYTES = 128 << 20
ROWS_PER_TASK = 150_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute a derived table once and cut its lineage (reliable checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def evenly_spread(df: DataFrame, rows: int | None = None) -> DataFrame:
    """The same rows over enough tasks for all cores: a compact file is often one task."""
    rows = df.count() if rows is None else rows
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether a table is small enough for every executor: 16 bytes a cell, and the bytes of its texts."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    width = reduce(add, texts, F.lit(16 * len(df.columns))).cast("long")
    return (df.agg(F.sum(width)).first()[0] or 0) <= max_bytes


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``large`` to a lookup table, broadcasting it when it has at most ``max_bytes`` bytes."""
    small = materialize(small)
    return large.join(F.broadcast(small) if fits_broadcast(small, max_bytes) else small, on, how)
