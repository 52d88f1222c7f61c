"""Listing history, model errors and drift against plain Python."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from estatelab.operators import regression as reg
from estatelab.plans import history, model_checks, modeling
from estatelab.plans.listings import CATEGORIES, NUMERIC, valid_rows


def plain(value):
    """Comparable values: null lowest, NaN above all numbers."""
    return (0, 0) if value is None else (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)


def test_error_sources_add_up(spark, tiny, scratch, monkeypatch):
    monkeypatch.setattr(modeling, "FOREST", reg.ForestParams(num_trees=8, max_depth=5, max_bins=32, seed=17))
    models = modeling.save_price_model(spark, tiny, os.path.join(scratch, "models"))
    monkeypatch.setattr(reg, "fit_forest", None)
    got = model_checks.price_error_sources(spark, tiny, models).toPandas()
    test = valid_rows(spark.read.parquet(f"{tiny}/house_listings.parquet")).toPandas()
    test = test[[modeling_side(k) for k in test.listing_id]]
    folded = {"region_name": test.region_name.str.strip(" ").str.lower(), "unit_type": test.unit_type.str.strip(" ").str.lower(), "bedrooms": test.bedrooms.astype(int).astype(str),
              "price_tenth": test.price.map(lambda p: str(-(-10 * (test.price <= p).sum() // len(test))))}
    for name, own in got.groupby("breakdown"):
        assert dict(zip(own.value, own.rows)) == folded[name].value_counts().to_dict()
        assert own.error_share.sum() == pytest.approx(1) and (own.bias.abs() <= own.rmse + 1e-6).all()
        assert dict(zip(own.value, own.mean_price)) == pytest.approx(test.price.groupby(folded[name]).mean().to_dict())


def modeling_side(key) -> bool:
    """Whether a listing is on the test side."""
    import hashlib
    return int(hashlib.md5(f"17:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32 >= 0.8


def test_drift_equals_brute_force(spark, tiny):
    rng = np.random.default_rng(2)
    base = pd.DataFrame({"x": rng.integers(0, 30, 400).astype(float), "e": np.nan, "t": rng.choice(["a", "b", "c"], 400)})
    new = pd.DataFrame({"x": rng.integers(5, 40, 300).astype(float), "e": 1.0, "t": rng.choice(["b", "c", "d"], 300)})
    new.loc[:20, "x"], new.loc[21:30, "x"] = np.nan, -1.0
    got = {r.column_name: r for r in model_checks.value_drift(spark.createDataFrame(base), spark.createDataFrame(new), ["x", "e"], ["t"]).collect()}
    x = new.x[new.x >= 0]
    assert got["x"].usable_rows == len(x) and got["x"].unseen_share == pytest.approx(((x > base.x.max()) | (x < base.x.min())).mean())
    assert got["x"]["shift"] == pytest.approx(max(abs((base.x <= v).mean() - (x <= v).mean()) for v in range(41)))
    assert got["t"]["shift"] == pytest.approx(sum(abs((base.t == v).mean() - (new.t == v).mean()) for v in "abcd") / 2)
    assert got["t"].unseen_share == pytest.approx((new.t == "d").mean()) and got["e"]["shift"] is None and got["e"].unseen_share is None
    whole = model_checks.export_drift(spark, tiny).collect()
    assert {r.column_name for r in whole} == {*NUMERIC, *CATEGORIES} and all(0 <= r["shift"] <= 1 and r.usable_rows <= r.new_rows for r in whole)
