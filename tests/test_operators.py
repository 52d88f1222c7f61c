"""Encoding, scaling, cosine, profiling and relational operators on small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelab.functions.split import key_fraction
from estatelab.functions.vectors import cosine_arrays
from estatelab.operators import relational
from estatelab.operators.encoding import apply_codes, category_codes, value_counts
from estatelab.operators.regression import residuals, rmse
from estatelab.operators.scaling import collect_stats, standardize
from estatelab.operators.joins import evenly_spread
from estatelab.operators.similarity import DonorBoxes, DonorGroups, _leaves, best_donors, cosine_to_query


def test_codes_rank_by_frequency_then_code_point(spark):
    df = spark.createDataFrame([(v,) for v in ["u", "t", "h", "h", "h", "u", "t", None, "H"]], "t string")
    codes = {r.value: r.code for r in category_codes(df, ["t"]).collect()}
    assert codes == {"h": 0.0, "t": 1.0, "u": 2.0, "H": 3.0}
    coded = apply_codes(df, category_codes(df, ["t"]), ["t"]).collect()
    assert {(r.t, r.t_indexed) for r in coded} == {("u", 2.0), ("t", 1.0), ("h", 0.0), (None, None), ("H", 3.0)}
    counts = {r.value: r.row_count for r in value_counts(df, ["t"]).collect()}
    assert counts[None] == 1 and sum(counts.values()) == 9


def test_standardize_is_null_for_constant_and_missing(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0), (float("nan"), 5.0)], "x double, c double")
    stats = collect_stats(df, ["x", "c"])
    assert stats["x"].n == 2 and stats["x"].mean == 2.0 and stats["x"].stddev == pytest.approx(math.sqrt(2))
    out = standardize(df, ["x", "c"], stats).collect()
    assert [r.x_norm for r in out][:2] == pytest.approx([-1 / math.sqrt(2), 1 / math.sqrt(2)])
    assert all(r.c_norm is None for r in out) and out[2].x_norm is None and out[3].x_norm is None


def test_cosine_examples(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (0.0, 0.0, 0.0), (None, 1.0, 1.0)], "a double, b double, c double")
    got = [r.score for r in cosine_to_query(df, ["a", "b", "c"], [9, 8, 4]).collect()]
    assert got[0] == pytest.approx(0.779336, abs=1e-6) and got[1] is None and got[2] is None
    arr = spark.createDataFrame([([1.0, 2.0, 3.0], [1.0, 2.0, 3.0])], "l array<double>, r array<double>")
    assert arr.select(cosine_arrays(F.col("l"), F.col("r")).alias("s")).first().s == pytest.approx(1.0)


def test_groups_of_donors_are_skipped_only_when_they_cannot_win():
    rng = np.random.default_rng(3)
    donors = rng.normal(size=(4000, 5))
    units = donors / np.linalg.norm(donors, axis=1, keepdims=True)
    centres = units[:250]
    group = (units @ centres.T).argmax(axis=1)
    radii = np.zeros(250)
    np.maximum.at(radii, group, np.linalg.norm(units - centres[group], axis=1))
    queries = rng.normal(size=(300, 5))
    queries[np.arange(300), rng.integers(0, 5, 300)] = np.nan
    best, scores = best_donors(queries, donors, 9)
    _, may = DonorGroups(centres, radii).cosines(queries, scores)
    assert may[np.arange(300), group[best]].all()
    assert may.mean() < 0.5


def test_boxes_send_queries_to_few_groups_and_never_miss_the_best():
    rng = np.random.default_rng(4)
    donors = rng.normal(size=(40_000, 6)) + 1
    units = donors / np.linalg.norm(donors, axis=1, keepdims=True)
    rows = _leaves(units)
    boxes = DonorBoxes(units[rows].min(axis=1), units[rows].max(axis=1))
    queries = donors[rng.integers(0, len(donors), 400)] + rng.normal(scale=0.05, size=(400, 6))
    queries[np.arange(400), rng.integers(0, 6, 400)] = np.nan
    queries[:50, 2] = np.nan  # some leave two out
    best, scores = best_donors(queries, donors, 9)
    query, near = boxes.reaching(queries, scores)
    found = set(zip(query.tolist(), near.tolist()))
    in_group = [{int(g) for g in np.flatnonzero((rows == donor).any(axis=1))} for donor in best]
    assert all(any((i, g) in found for g in groups) for i, groups in enumerate(in_group))
    assert len(found) < 0.03 * len(queries) * len(rows)


def test_a_task_gets_no_more_rows_when_the_table_grows(spark):
    assert evenly_spread(spark.range(10).toDF("id"), rows=15_000_000).rdd.getNumPartitions() >= 100


def test_missing_and_negative_filters_partition(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, -1.0), (4, float("nan"))], "id long, v double")
    miss = {r.id for r in relational.rows_with_missing(df, ["v"]).collect()}
    keep = {r.id for r in relational.drop_missing_rows(df, ["v"]).collect()}
    neg = {r.id for r in relational.rows_with_negatives(df, ["v"]).collect()}
    assert miss == {2, 4} and keep == {1, 3} and neg == {3}


def test_lookup_counts_each_row_once(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id long, x string")
    ids = spark.createDataFrame([(1,), (1,), (3,)], "id long")
    got = sorted((r.x, r.n) for r in relational.lookup_by_id(df, "id", ids, "n").collect())
    assert got == [("a", 2), ("b", 2)]


def test_keyed_split_fraction(spark):
    df = spark.createDataFrame([(5,)], "k long")
    frac = df.select(key_fraction("k", 17).alias("f")).first().f
    import hashlib
    want = int(hashlib.md5(b"17:5").hexdigest()[:8], 16) / 2 ** 32
    assert frac == pytest.approx(want)


def test_residuals_and_rmse(spark):
    df = spark.createDataFrame([(3.0, 0.0), (5.0, 9.0)], "y double, p double")
    assert [r.difference for r in residuals(df, "y", "p").collect()] == [3.0, -4.0]
    assert rmse(df, "y", "p").first().rmse == pytest.approx(3.535534, abs=1e-6)


def test_replace_cells_keeps_rows_and_types(spark):
    df = spark.createDataFrame([(1, 5, 1.0), (1, 5, 1.0), (2, 6, 2.0)], "id long, n int, x double")
    patches = spark.createDataFrame([(1, "n", 9.0), (2, "x", 7.5), (3, "x", 1.0)],
                                    "id long, column_name string, new_value double")
    out = sorted(tuple(r) for r in relational.replace_cells(df, "id", patches, ["n", "x"]).collect())
    assert out == [(1, 9, 1.0), (1, 9, 1.0), (2, 6, 7.5)]


def test_assemble_vector_and_keyed_split(spark):
    from estatelab.operators.regression import assemble_vector, train_test_split
    df = spark.createDataFrame([(i, float(i), None if i == 3 else 1.0) for i in range(10)], "k long, a double, b double")
    vec = {r.k: r.features.toArray().tolist() for r in assemble_vector(df, ["a", "b"]).collect()}
    assert vec[2] == [2.0, 1.0] and math.isnan(vec[3][1])
    train, test = train_test_split(df, "k")
    assert train.count() + test.count() == 10
    assert set(r.k for r in train.collect()).isdisjoint(r.k for r in test.collect())


def test_numbers_follow_the_order_over_all_tasks(spark):
    from estatelab.operators.ranking import numbered
    rows = [(g, f"v{k * 37 % 500:03d}", k % 7) for g in ("a", "b") for k in range(500)] + [("c", "only", 1)]
    df = spark.createDataFrame(rows, "g string, v string, n int").repartition(5)
    got = numbered(df, ["g"], [F.desc("n"), F.asc("v")]).collect()
    assert len({r.place for r in got if r.g == "a"}) == 500
    for g in ("a", "b", "c"):
        assert [(r.n, r.v) for r in sorted((r for r in got if r.g == g), key=lambda r: r.place)] == sorted(((n, v) for h, v, n in rows if h == g), key=lambda x: (-x[0], x[1]))
    assert numbered(df.limit(0), ["g"], [F.asc("v")]).count() == 0
