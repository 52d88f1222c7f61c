"""Repair: validity split, statistics, nearest donor and repaired cells on a small table."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelab.functions import cells
from estatelab.operators import similarity
from estatelab.plans.cleaning import Repair, donor_ties, repair_log_rows, repaired_table

COLS = ("price", "distance", "bedrooms", "bathrooms")
ROWS = [
    (1, 400.0, 12.0, 1.0, 1.0),
    (2, 600.0, 10.0, 2.0, 1.0),
    (3, 800.0, 6.0, 3.0, 2.0),
    (4, 1200.0, 4.0, 4.0, 2.0),
    (5, 1500.0, 8.0, 5.0, 3.0),
    (6, 600.0, 10.0, 2.0, 1.0),   # a duplicate of row 2 that must survive
    (7, None, 5.0, 4.0, 2.0),
    (8, 650.0, -1.0, 2.0, 1.0),
    (9, 1400.0, 7.0, None, None),
    (10, None, 11.0, 1.0, -1.0),
    (11, None, None, None, None),
]


@pytest.fixture()
def table(spark):
    df = spark.createDataFrame(ROWS, "id long, price double, distance double, bedrooms double, bathrooms double")
    return df.withColumn("valid", ~cells.any_bad(df, COLS))


@pytest.fixture()
def repair(table):
    return Repair(coded=table, donor_rows=table.where("valid"), key_cols=("id",), cols=COLS)


def test_donor_statistics(repair):
    st = repair.stats
    assert st["price"].mean == pytest.approx(850.0)
    assert st["price"].stddev == pytest.approx(418.330013, abs=1e-6)
    assert st["distance"].stddev == pytest.approx(2.943920, abs=1e-6)
    assert st["bedrooms"].stddev == pytest.approx(1.471960, abs=1e-6)
    assert st["bathrooms"].stddev == pytest.approx(0.816497, abs=1e-6)


def test_nearest_donors_and_ties(repair):
    got = {r.id: (r.donor_id, r.score) for r in repair.matched.collect()}
    assert got[7][0] == 4 and got[7][1] == pytest.approx(0.992516, abs=1e-6)
    assert got[8][0] == 2 and got[8][1] == pytest.approx(0.995676, abs=1e-6)   # 2 and 6 tie
    assert got[9][0] == 5 and got[9][1] == pytest.approx(0.966644, abs=1e-6)
    assert got[10][0] == 1 and got[10][1] == pytest.approx(0.987763, abs=1e-6)  # 1, 2 and 6 tie
    assert got[11][0] is None and got[11][1] is None


def test_repaired_values(repair):
    out = {r.id: r for r in repaired_table(repair, keep=("id",)).collect()}
    assert len(out) == 11
    assert out[7].price == 1200.0
    assert out[8].distance == 10.0 and out[8].price == 650.0
    assert (out[9].bedrooms, out[9].bathrooms) == (5.0, 3.0)
    assert (out[10].price, out[10].bathrooms) == (400.0, 1.0)
    assert out[11].price is None
    for i in range(1, 7):
        assert out[i].asDict() == {"id": i, **dict(zip(COLS, ROWS[i - 1][1:]))}


def test_repair_log_covers_every_bad_cell(repair):
    log = repair_log_rows(repair).collect()
    assert len(log) == 10
    for r in log:
        if r.donor_id is not None:
            assert r.new_value is not None and not math.isnan(r.new_value) and r.new_value >= 0


def test_repeats_are_kept(spark):
    rows = ROWS + [ROWS[6], ROWS[6]]
    df = spark.createDataFrame(rows, "id long, price double, distance double, bedrooms double, bathrooms double")
    df = df.withColumn("valid", ~cells.any_bad(df, COLS))
    rep = Repair(coded=df, donor_rows=df.where("valid"), key_cols=("id",), cols=COLS)
    out = repaired_table(rep, keep=("id",)).where("id = 7").collect()
    assert [r.price for r in out] == [1200.0, 1200.0, 1200.0]


def test_no_invalid_rows_and_no_donors(spark):
    clean = spark.createDataFrame(ROWS[:6], "id long, price double, distance double, bedrooms double, bathrooms double")
    clean = clean.withColumn("valid", F.lit(True))
    rep = Repair(coded=clean, donor_rows=clean, key_cols=("id",), cols=COLS)
    assert repaired_table(rep, keep=("id",)).count() == 6
    dirty = spark.createDataFrame(ROWS[6:], "id long, price double, distance double, bedrooms double, bathrooms double")
    dirty = dirty.withColumn("valid", F.lit(False))
    rep = Repair(coded=dirty, donor_rows=dirty.where("valid"), key_cols=("id",), cols=COLS)
    out = repaired_table(rep, keep=("id",)).collect()
    assert len(out) == 5 and all(r.price is None or r.price == 650.0 or r.price == 1400.0 for r in out)


def test_nan_is_repaired_and_zero_is_kept(spark):
    rows = ROWS[:6] + [(12, 0.0, 10.0, 2.0, float("nan"))]
    df = spark.createDataFrame(rows, "id long, price double, distance double, bedrooms double, bathrooms double")
    df = df.withColumn("valid", ~cells.any_bad(df, COLS))
    assert df.where("id = 12").first().valid is False
    rep = Repair(coded=df, donor_rows=df.where("valid"), key_cols=("id",), cols=COLS)
    r = repaired_table(rep, keep=("id",)).where("id = 12").first()
    assert r.price == 0.0 and r.bathrooms in (1.0, 2.0, 3.0)


def test_constant_column_is_left_out(spark):
    rows = [(i, float(p), 5.0, float(b)) for i, p, b in [(1, 400, 1), (2, 800, 3), (3, 1200, 4)]]
    rows.append((4, None, 5.0, 3.0))
    df = spark.createDataFrame(rows, "id long, price double, distance double, bedrooms double")
    cols = ("price", "distance", "bedrooms")
    df = df.withColumn("valid", ~cells.any_bad(df, cols))
    rep = Repair(coded=df, donor_rows=df.where("valid"), key_cols=("id",), cols=cols)
    assert "distance" not in rep.usable
    got = rep.matched.first()
    assert got.donor_id == 2 and got.score == pytest.approx(1.0)


def test_tied_donors_are_ordered_by_value(spark):
    rows = [(1, 10, 900.0, 2.0, 3.0), (1, 10, 400.0, 2.0, 3.0), (1, 10, 400.0, 2.0, 3.0), (1, 11, 100.0, 2.0, 3.0), (2, 5, 50.0, 3.0, 1.0), (7, 1, None, 2.0, 3.0), (8, 1, None, None, None)]
    table = spark.createDataFrame(rows, "listing_id long, ingested_at long, price double, bedrooms double, bathrooms double")
    cols = ("price", "bedrooms", "bathrooms")
    table = table.withColumn("valid", ~cells.any_bad(table, cols))
    got = {r.listing_id: r for r in donor_ties(Repair(coded=table, donor_rows=table.where("valid"), cols=cols)).collect()}
    assert (got[7].donor_id, got[7].donor_ingested_at, got[7].tied_rows, got[7].donor_price) == (1, 10, 2, 400.0)
    assert (got[8].donor_id, got[8].tied_rows, got[8].donor_price) == (None, 0, None)


@pytest.mark.parametrize("task_queries", [100_000, 7])
def test_search_matches_brute_force(spark, monkeypatch, task_queries):
    monkeypatch.setattr(similarity, "TILE_QUERIES", task_queries)
    rng = np.random.default_rng(7)
    n_valid, n_bad, dims = 400, 60, 5
    good = rng.integers(0, 4, size=(n_valid, dims)).astype(float)  # small integers: many ties
    bad = rng.integers(0, 4, size=(n_bad, dims)).astype(float)
    bad[np.arange(n_bad), rng.integers(0, dims, n_bad)] = -1.0
    rows = [(i, *map(float, v)) for i, v in enumerate(np.vstack([good, bad]))]
    names = tuple(f"c{j}" for j in range(dims))
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in names))
    df = df.withColumn("valid", ~cells.any_bad(df, names)).repartition(7)
    rep = Repair(coded=df, donor_rows=df.where("valid"), key_cols=("id",), cols=names)
    got = {r.id: r.donor_id for r in rep.matched.collect()}
    mean, sd = good.mean(axis=0), good.std(axis=0, ddof=1)
    zg = (good - mean) / sd
    for k, v in enumerate(bad):
        mask = v >= 0
        zq = np.where(mask, (v - mean) / sd, 0.0)
        num = zg @ zq
        den = np.sqrt((zq * zq).sum() * ((zg * zg) * mask).sum(axis=1))
        with np.errstate(invalid="ignore", divide="ignore"):
            score = np.where(den > 0, np.floor(num / den * 1e9 + 0.5), -np.inf)
        want = int(np.argmax(score)) if np.isfinite(score.max()) else None
        assert got[n_valid + k] == want


def test_approximate_search_never_drops_a_row_or_beats_exact(spark):
    rng = np.random.default_rng(5)
    good = rng.normal(size=(3000, 6))
    bad = rng.normal(size=(200, 6))
    bad[np.arange(200), rng.integers(0, 6, 200)] = -5.0
    names = tuple(f"c{j}" for j in range(6))
    rows = [(i, *map(float, v)) for i, v in enumerate(np.vstack([np.abs(good), np.abs(bad) * (bad >= -4.9) - 1.0 * (bad < -4.9)]))]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in names))
    df = df.withColumn("valid", ~cells.any_bad(df, names))
    exact = Repair(coded=df, donor_rows=df.where("valid"), key_cols=("id",), cols=names)
    approx = Repair(coded=df, donor_rows=df.where("valid"), key_cols=("id",), cols=names, approximate=True)
    e = {r.id: r.score for r in exact.matched.collect()}
    a = {r.id: r.score for r in approx.matched.collect()}
    assert set(a) == set(e) and len(a) == 200
    assert all(a[k] is not None for k in a if e[k] is not None)
    assert all(a[k] <= e[k] + 1e-9 for k in a if e[k] is not None)
    assert np.mean([e[k] - a[k] for k in a if e[k] is not None]) < 0.02


def test_leaves_keep_every_best_donor_and_spare_most_scores():
    rng = np.random.default_rng(11)
    donors, queries = rng.normal(size=(4000, 4)), rng.normal(size=(300, 4))
    queries[np.arange(300), rng.integers(0, 4, 300)] = np.nan
    best, floors = similarity.best_donors(queries, donors, 9)
    blocks = list(similarity._worth_scoring(queries, floors, donors))
    scored = {(row, donor) for rows, near in blocks for row in rows for donor in near}
    assert all((row, donor) in scored for row, donor in enumerate(best))
    assert len(scored) < queries.shape[0] * len(donors) / 4


def _searched(queries, donors):
    """The best cosine of each query without a score to beat, and how many scores that took."""
    best, scored = np.full(len(queries), -np.inf), 0
    for rows, near in similarity._worth_scoring(queries, np.full(len(queries), -1.0), donors):
        best[rows] = np.fmax(best[rows], similarity.best_donors(queries[rows], donors[near], 9)[1])
        scored += len(rows) * len(near)
    return best, scored


def test_queries_without_a_score_to_beat_are_spared_most_donors():
    rng = np.random.default_rng(3)
    donors, queries = rng.normal(size=(20_000, 4)), rng.normal(size=(300, 4))
    queries[np.arange(290), rng.integers(0, 3, 290)] = np.nan  # the last ten leave nothing out
    best, scored = _searched(queries, donors)
    np.testing.assert_allclose(best, similarity.best_donors(queries, donors, 9)[1], atol=1e-12)
    assert scored < len(queries) * len(donors) / 10


def test_few_queries_with_the_same_gap_are_spared_most_donors():
    rng = np.random.default_rng(8)
    donors, queries = rng.normal(size=(20_000, 4)), rng.normal(size=(8, 4))
    queries[:4, 1] = queries[4:, 2] = np.nan
    best, scored = _searched(queries, donors)
    np.testing.assert_allclose(best, similarity.best_donors(queries, donors, 9)[1], atol=1e-12)
    assert scored < len(queries) * len(donors) / 10


def test_donors_without_length_hide_no_opposite_ones():
    rng = np.random.default_rng(4)
    donors = np.column_stack([-rng.uniform(1, 2, (2000, 2)), np.ones(2000)])
    donors[::2, :2] = 0.0
    queries = np.column_stack([rng.uniform(1, 2, (100, 2)), np.full(100, np.nan)])
    best, _ = _searched(queries, donors)
    np.testing.assert_allclose(best, similarity.best_donors(queries, donors, 9)[1], atol=1e-12)
