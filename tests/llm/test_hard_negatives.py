"""Hard negatives against a brute-force search over made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from estatelab.llm import hard_negatives as hard

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score int"


def by_brute_force(rows, is_anchor, positives=5, negatives=5):
    rows = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v in rows
            if None not in (i, label, v) and len(v) == 8 and None not in v and np.isfinite(v).all()]
    out = []
    for anchor, label, vector in rows:
        if is_anchor(anchor):
            scored = sorted((-int(v @ vector), i, other) for i, other, v in rows)
            for p, i, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
                fit = [(-n, j) for n, j, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
                out += [(anchor, i, rank + 1, j, -p, n) for rank, (n, j) in enumerate(fit[:negatives])]
    return sorted(out)


def mined(spark, rows, **more):
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard.hard_negatives(vectors, F.col("vec_id") % 10 == 0, **more).collect()))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard, "TILE", 7)
    monkeypatch.setattr(hard, "ROWS", 50)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(600, 8)), 1)  # coarse values make ties
    vectors[100:200] = vectors[100]
    rows = [(k, int(rng.integers(3)) if k % 3 else 0, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(600, None, vectors[0].tolist()), (610, 1, None), (620, 1, [None] * 8), (630, 1, [float("nan")] * 8), (640, 1, [1.0]), (650, 1, [0.0] * 8), (None, 1, vectors[1].tolist())]
    want = by_brute_force(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and mined(spark, rows) == want


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, 1, [1.0] * 8), (1, 1, [1.0] * 8), (1, 1, [1.0] * 8), (2, 2, [0.9] * 8), (2, 2, [0.9] * 8), (3, 2, [0.5] * 8)]
    assert mined(spark, rows) == by_brute_force(rows, lambda i: i == 0) and len(mined(spark, rows)) == 4
    assert mined(spark, []) == mined(spark, rows[3:5]) == []
