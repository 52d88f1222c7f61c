"""Price checks, the delivery audit and the jobs on export files, against brute force."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from estatelab.plans import pricing
from estatelab.plans.listings import CODED, FEATURES, coded_listings, read_listings


def test_price_outliers_match_brute_force(spark, tiny):
    t = pd.read_parquet(f"{tiny}/house_listings.parquet", columns=["listing_id", "price", "bedrooms", "unit_type", "region_name"]).dropna()
    t = t[(t.bedrooms >= 0) & (t.price >= 0)]
    keys = [t.bedrooms, t.unit_type.str.strip().str.lower(), t.region_name.str.strip().str.lower()]
    expected = []
    for _, group in t.groupby(keys):
        logs = np.log(group.price[group.price > 0])
        if len(logs):
            q1, q3 = np.quantile(logs, [0.25, 0.75])
            low, high = np.exp(q1 - 3 * (q3 - q1)), np.exp(q3 + 3 * (q3 - q1))
            expected += [(i, "low" if p < low else "high", len(logs)) for i, p in zip(group.listing_id, group.price)
                         if p < low * (1 - 1e-12) or p > high * (1 + 1e-12)]
    assert sorted((r.listing_id, r.side, r.peers) for r in pricing.price_outliers(spark, tiny).collect()) == sorted(expected)


def test_price_drivers_match_least_squares(spark, tiny):
    got = {r.feature: r for r in pricing.price_drivers(spark, tiny).collect()}
    rows = coded_listings(read_listings(spark, tiny)).where("valid").select(*CODED).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[list(FEATURES)]])
    solved = np.linalg.lstsq(x, rows.price, rcond=None)[0]
    assert list(got) == list(FEATURES)
    for f, expected in zip(FEATURES, solved[1:]):
        assert got[f].n_rows == len(rows) and got[f].vif >= 1
        assert got[f].coefficient == pytest.approx(expected, rel=1e-5)
