"""Price forests: settings, save and reload, and error against simple predictors."""

import os

import pytest
from pyspark.sql import functions as F

from estatelab.operators import regression as reg
from estatelab.plans.listings import FEATURES, LABEL
from estatelab.plans.modeling import _bedroom_baseline, model_rows

SMALL_FOREST = reg.ForestParams(num_trees=20, max_depth=5, max_bins=32, seed=17)


@pytest.fixture(scope="module")
def rows(spark, tiny):
    return model_rows(spark, tiny)


def test_forest_settings_and_reload(spark, rows, scratch):
    train = rows.where(F.col("side") == "train")
    model = reg.fit_forest(train, LABEL, FEATURES, SMALL_FOREST)
    forest = model.stages[-1]
    assert forest.getNumTrees == 20 and forest.getOrDefault("maxDepth") == 5
    assert forest.getOrDefault("maxBins") == 32 and forest.getOrDefault("impurity") == "variance"
    assert forest.getOrDefault("bootstrap") is True and forest.getOrDefault("seed") == 17
    path = os.path.join(scratch, "forest")
    reg.save_model(model, path)
    reg.save_model(model, path)  # a second save replaces the first
    again = reg.load_model(path)
    assert reg.model_features(again) == list(FEATURES)
    test = rows.where(F.col("side") == "test")
    before = {(r.listing_id, r.ingested_at): r.prediction for r in reg.predict(model, test).collect()}
    after = {(r.listing_id, r.ingested_at): r.prediction for r in reg.predict(again, test).collect()}
    assert before == after
    lo, hi = train.agg(F.min(LABEL), F.max(LABEL)).first()
    assert all(lo <= p <= hi for p in after.values())


def test_forest_fit_holds_no_node_of_each_row_and_tree(rows):
    model = reg.fit_forest(rows.where(F.col("side") == "train"), LABEL, FEATURES, reg.ForestParams(num_trees=2))
    assert model.stages[-1].getOrDefault("cacheNodeIds") is False


def test_boosted_trees_hold_no_node_of_each_row(rows):
    model = reg.fit_boosted_trees(rows.where(F.col("side") == "train"), LABEL, FEATURES, rounds=2)
    assert model.stages[-1].getOrDefault("cacheNodeIds") is False


def test_forest_beats_the_mean_price(spark, rows):
    train, test = rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")
    model = reg.fit_forest(train, LABEL, FEATURES, SMALL_FOREST)
    forest_rmse = reg.rmse(reg.predict(model, test), LABEL, "prediction").first().rmse
    mean_price = train.agg(F.avg(LABEL)).first()[0]
    mean_rmse = reg.rmse(test.withColumn("p", F.lit(mean_price)), LABEL, "p").first().rmse
    assert forest_rmse < mean_rmse


def test_importances_sum_to_one(spark, rows):
    model = reg.fit_forest(rows.where(F.col("side") == "train"), LABEL, FEATURES, SMALL_FOREST)
    imp = dict(reg.feature_importances(model))
    assert set(imp) == set(FEATURES) and all(v >= 0 for v in imp.values())
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)


def test_bedroom_baseline_falls_back_to_overall_mean(spark, rows):
    base = _bedroom_baseline(rows)
    assert base.where(F.col("prediction").isNull()).count() == 0
    assert base.count() == rows.where(F.col("side") == "test").count()


def test_forest_over_many_rows_is_fitted_in_parts(spark, rows, scratch, monkeypatch):
    train, test = (rows.where(F.col("side") == side) for side in ("train", "test"))
    monkeypatch.setattr(reg, "COUNTS_HELD", 1)
    monkeypatch.setattr(reg, "LEAST_TREES", 8)
    path = os.path.join(scratch, "parts")
    reg.save_model(reg.fit_forest(train, LABEL, FEATURES, SMALL_FOREST), path)
    model = reg.load_model(path)
    forests = model.stages[1:-1]
    assert [forest.getNumTrees for forest in forests] == [7, 7, 6]
    assert sum(share for _, share in reg.feature_importances(model)) == pytest.approx(1)
    scored = reg.predict(model, test)
    assert scored.columns == [*test.columns, "prediction"]
    vectors = model.stages[0].transform(test.limit(5))
    for row in vectors.collect():
        mean = sum(forest.predict(row["__features"]) * forest.getNumTrees for forest in forests) / 20
        same = scored.where((F.col("listing_id") == row.listing_id) & (F.col("ingested_at") == row.ingested_at)).first()
        assert same.prediction == pytest.approx(mean)
