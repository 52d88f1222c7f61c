"""Keyed, partition-independent train/test assignment.

``randomSplit`` depends on partitioning and row order, so the same key can
land on different sides between runs.  Here the side is a pure function of the
key: the first 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned
32-bit number and divided by 2**32 give a fraction in [0, 1).  Every version
of a listing lands on the same side, on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def key_fraction(key: str | Column, seed: int) -> Column:
    """Deterministic fraction in [0, 1) for a key and a seed."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(4294967296.0)


def side(key: str | Column, seed: int = 17, train_fraction: float = 0.8) -> Column:
    """'train' when the key's fraction is below ``train_fraction``, else 'test'."""
    return F.when(key_fraction(key, seed) < F.lit(train_fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))


def is_train(key: str | Column, seed: int = 17, train_fraction: float = 0.8) -> Column:
    return key_fraction(key, seed) < F.lit(train_fraction)
