"""Price model jobs with small forests, against rules worked out in pandas."""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from estatelab.operators import regression as reg
from estatelab.plans import  modeling
from estatelab.plans.listings import FEATURES, NUMERIC, REPAIR_COLUMNS


@pytest.fixture(autouse=True)
def small_forests(monkeypatch):
    monkeypatch.setattr(modeling, "FOREST", reg.ForestParams(num_trees=8, max_depth=5, max_bins=32, seed=17))
    monkeypatch.setattr(modeling, "TUNE_TREES", (2, 4))
    monkeypatch.setattr(modeling, "TUNE_DEPTHS", (2, 5))


def fraction(key, seed=17):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


@pytest.fixture(scope="module")
def valid(tiny):
    rows = pd.read_parquet(f"{tiny}/house_listings.parquet")
    rows = rows[rows[list(REPAIR_COLUMNS)].notna().all(axis=1) & (rows[list(NUMERIC)] >= 0).all(axis=1)]
    return rows.assign(train=[fraction(k) < 0.8 for k in rows.listing_id])


def rmse(error):
    return math.sqrt((error ** 2).mean())


def test_learners_share_their_test_rows(spark, tiny, valid, scratch):
    got = {r.learner: r for r in modeling.compare_price_learners(spark, tiny, scratch).collect()}
    train, test = valid[valid.train], valid[~valid.train]
    assert set(got) == {"forest", "boosted_trees", "linear"} == set(os.listdir(scratch))
    for r in got.values():
        assert (r.train_rows, r.test_rows) == (len(train), len(test)) and r.mae <= r.rmse
        assert r.baseline_rmse == pytest.approx(rmse(test.price - train.price.mean()))
    assert got["forest"].rmse < got["forest"].baseline_rmse and got["linear"].rmse < got["linear"].baseline_rmse
    modeling.compare_price_learners(spark, tiny, scratch)  # replaces the saved models


def test_least_squares_has_an_effect_for_each_code_and_none_for_new_ones(spark):
    effect = {0: 5.0, 1: -3.0, 2: 8.0}
    train = spark.createDataFrame([(float(x), float(c), 2.0 * x + effect[c]) for x in range(20) for c in effect], "x double, c double, y double")
    model = reg.fit_linear(train, "y", ["x", "c"], ["c"])
    assert all(r.prediction == pytest.approx(r.y, abs=1e-3) for r in reg.predict(model, train).collect())
    new = reg.predict(model, spark.createDataFrame([(1.0, 7.0), (2.0, 7.0)], "x double, c double"))
    first, second = (r.prediction for r in new.orderBy("x").collect())
    assert new.columns == ["x", "c", "prediction"] and second - first == pytest.approx(2.0, abs=1e-3)


def test_predictions_of_test_rows(spark, tiny, valid):
    test, got = valid[~valid.train], modeling.predict_price(spark, tiny).toPandas()
    assert sorted(zip(got.listing_id, got.price)) == sorted(zip(test.listing_id, test.price))
    assert got.prediction.between(valid[valid.train].price.min(), valid[valid.train].price.max()).all()


def test_models_side_by_side(spark, tiny, valid):
    got = {r.model_name: r for r in modeling.compare_models(spark, tiny).collect()}
    train, test = valid[valid.train], valid[~valid.train]
    assert {r.test_rows for r in got.values()} == {len(test)} and set(got) == {"A", "B", "baseline"}
    assert got["baseline"].rmse == pytest.approx(rmse(test.price - train.price.mean()))
    assert got["A"].rmse < got["baseline"].rmse


def test_importances(spark, tiny):
    got = {r.feature: r.importance for r in modeling.feature_importance(spark, tiny).collect()}
    assert set(got) == set(FEATURES) and sum(got.values()) == pytest.approx(1) and min(got.values()) >= 0


def test_tuning_takes_the_least_validation_error(spark, tiny, valid):
    got, train = modeling.tune_forest_params(spark, tiny).toPandas(), valid[valid.train]
    fit = sum(fraction(k, 18) < 0.8 for k in train.listing_id)
    assert len(got) == 4 and set(got.fit_rows) == {fit} and set(got.val_rows) == {len(train) - fit}
    assert got.chosen.sum() == 1 and got.val_rmse[got.chosen].item() == got.val_rmse.min()


def test_training_and_evaluation_of_repaired_listings(spark, tiny, scratch):
    trained = {r.model_name: r for r in modeling.train_price_forests(spark, tiny, scratch).collect()}
    split = [spark.read.parquet(os.path.join(scratch, side)).toPandas() for side in ("train", "test")]
    assert sum(map(len, split)) == len(pd.read_parquet(f"{tiny}/house_listings.parquet"))
    assert trained["A"].features == list(FEATURES) and trained["B"].features == ["bathrooms"]
    for r in modeling.evaluate_price_forests(spark, tiny, scratch).collect():
        train, test = (t[(t[["price", *trained[r.model_name].features]] >= 0).all(axis=1)] for t in split)
        assert (trained[r.model_name].train_rows, r.test_rows) == (len(train), len(test))
        assert r.baseline_rmse == pytest.approx(rmse(test.price - train.price.mean())) and 0 < r.rmse < 2 * r.baseline_rmse
