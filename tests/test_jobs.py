"""Listing jobs without reference SQL, checked against brute force, laws or round trips."""

import csv
import math
import re

import numpy as np
import pandas as pd
import pytest

from estatelab.plans import features, modeling, quality, reports

CANDIDATES = ["distance", "zipcode", "bedrooms", "bathrooms", "garages", "lot_size", "property_count"]


@pytest.fixture(scope="module")
def listings(tiny):
    return pd.read_parquet(f"{tiny}/house_listings.parquet")


def _tau_b(a, b):
    n = len(a)
    dx = np.sign(a[:, None] - a[None, :])
    dy = np.sign(b[:, None] - b[None, :])
    n0 = n * (n - 1) / 2
    tx, ty = ((dx == 0).sum() - n) / 2, ((dy == 0).sum() - n) / 2
    return (dx * dy).sum() / 2 / math.sqrt((n0 - tx) * (n0 - ty))


def _pair(listings, x, y):
    d = listings[[x, y]].astype(float).dropna()
    return d[x].to_numpy(), d[y].to_numpy()


def test_approx_quantiles_respect_rank_bounds(spark, tiny, listings):
    prices = listings[listings.price.notna() & ~np.isnan(listings.price) & (listings.price >= 0)]
    for r in reports.approx_price_quantiles(spark, tiny).collect():
        grp = prices[prices.unit_type.isna()] if r.unit_type is None else prices[prices.unit_type == r.unit_type]
        v = grp.price.to_numpy()
        assert r.n == len(v) and r.value in set(v)
        assert (v <= r.value).sum() >= (r.p - 0.01) * len(v) and (v >= r.value).sum() >= (1 - r.p - 0.01) * len(v)


def test_approx_distinct_within_five_percent(spark, tiny, listings):
    for r in reports.approx_distinct_listings(spark, tiny).collect():
        grp = listings[listings.region_name.isna()] if r.region_name is None else listings[listings.region_name == r.region_name]
        exact = grp.listing_id.nunique()
        assert r.rows == len(grp) and abs(r.distinct_listings - exact) <= 0.05 * exact and r.distinct_listings <= r.rows


def test_dedupe_laws(spark, tiny, listings):
    out = reports.dedupe_listings(spark, tiny).toPandas()
    assert len(out) == listings.listing_id.nunique() == out.listing_id.nunique()
    latest = listings.groupby("listing_id").listed_at.max().dt.tz_convert("UTC").dt.tz_localize(None)
    got = pd.to_datetime(out.set_index("listing_id").listed_at).astype("datetime64[us]")
    assert (got == latest.loc[out.listing_id].astype("datetime64[us]").to_numpy()).all()
    copies = listings.groupby("listing_id").size()
    assert (out.set_index("listing_id").copies == copies.loc[out.listing_id].to_numpy()).all()


def test_assemble_features_follows_codes(spark, tiny):
    feats = {(r.listing_id, r.ingested_at): r.features for r in features.assemble_features(spark, tiny).collect()}
    codes = {(r.listing_id, r.ingested_at): r for r in features.index_categories(spark, tiny).collect()}
    for key, arr in list(feats.items())[:300]:
        assert len(arr) == 10
        c = codes[key]
        for got, want in zip(arr[7:], (c.suburb_indexed, c.unit_type_indexed, c.region_name_indexed)):
            assert (want is None and math.isnan(got)) or got == want


def test_profile_types(spark, tiny):
    prof = {r.column_name: r for r in quality.profile_listings(spark, tiny).collect()}
    assert prof["listing_id"].data_type == "bigint" and prof["zipcode"].data_type == "int"
    assert prof["listed_at"].data_type == "timestamp" and prof["remarks"].position == 15


def test_end_to_end_models_beat_the_mean(spark, tiny, scratch):
    out = {r.model_name: r for r in modeling.price_model_end_to_end(spark, tiny, scratch).collect()}
    assert set(out) == {"A", "B"}
    assert out["A"].rmse < out["A"].baseline_rmse and out["A"].test_rows > 0
