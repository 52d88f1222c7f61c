"""Held-out repair accuracy: the masked sample, the copied values and the report."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelab.plans.listings import CODED, CODES, coded_listings, read_listings
from estatelab.plans.repair_accuracy import accuracy_report, holdout_repairs, masked_probes

FRACTION = 0.3


@pytest.fixture(scope="module")
def coded(spark, tiny):
    return coded_listings(read_listings(spark, tiny)).cache()


def test_probes_hide_one_cell_of_held_out_listings(coded):
    probes, donors = masked_probes(coded, FRACTION)
    p = probes.toPandas()
    assert len(p) > 0
    assert (p[list(CODED)].isna().sum(axis=1) == 1).all()
    for _, r in p.iterrows():
        assert np.isnan(r[r["masked_column"]]) and not np.isnan(r["hidden_value"])
    # Every version of a held-out listing is a probe, none is a donor.
    held = set(p["listing_id"])
    assert donors.where(F.col("listing_id").isin(list(held))).count() == 0
    n_valid = coded.where("valid").count()
    assert len(p) + donors.count() == n_valid
    assert coded.where("valid").where(F.col("listing_id").isin(list(held))).count() == len(p)


def test_copied_values_match_brute_force(coded):
    probes, donors = masked_probes(coded, FRACTION)
    rows, _ = holdout_repairs(coded, FRACTION)
    # Repeated rows share a key, so values are compared as a list per key.
    got = defaultdict(list)
    for r in rows.collect():
        got[(r.listing_id, r.ingested_at)].append(r.copied_value)

    d = donors.toPandas()
    d["__t"] = d["ingested_at"].astype("int64")
    d = d.sort_values(["listing_id", "__t"]).reset_index(drop=True)
    pool = d[list(CODED)].to_numpy(float)
    mean, sd = pool.mean(axis=0), pool.std(axis=0, ddof=1)
    usable = sd > 0
    z = np.where(usable, (pool - mean) / np.where(usable, sd, 1.0), 0.0)
    p = probes.toPandas()
    assert sum(map(len, got.values())) == len(p)
    want_all = defaultdict(list)
    for _, r in p.iterrows():
        v = r[list(CODED)].to_numpy(float)
        mask = usable & ~np.isnan(v)
        zq = np.where(mask, (np.nan_to_num(v) - mean) / np.where(usable, sd, 1.0), 0.0)
        num = z @ zq
        den = np.sqrt((zq * zq).sum() * ((z * z) * mask).sum(axis=1))
        with np.errstate(invalid="ignore", divide="ignore"):
            score = np.where(den > 0, np.floor(num / den * 1e9 + 0.5), -np.inf)
        col = CODED.index(r["masked_column"])
        want = pool[int(np.argmax(score)), col] if np.isfinite(score.max()) else None
        want_all[(r["listing_id"], r["ingested_at"].to_pydatetime())].append(want)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want_all.items()}


def test_report_counts_every_masked_cell(spark, coded):
    probes, _ = masked_probes(coded, FRACTION)
    rows, rep = holdout_repairs(coded, FRACTION)
    report = {r.column_name: r for r in accuracy_report(rows, rep, spark).collect()}
    assert len(report) == len(CODED)
    assert sum(r.masked_cells for r in report.values()) == probes.count()
    by_col = {r["masked_column"]: r["count"] for r in rows.groupBy("masked_column").count().collect()}
    for c in CODED:
        name = c[: -len("_indexed")] if c in CODES else c
        r = report[name]
        assert r.masked_cells == by_col.get(c, 0)
        assert r.exact_matches <= r.repaired_cells <= r.masked_cells
        if c in CODES:
            assert r.mean_abs_error is None and r.rmse is None
        elif r.repaired_cells:
            assert r.rmse >= r.mean_abs_error >= 0


def test_exact_copies_are_recovered(spark):
    # Made-up rows: every listing has a twin under another id, so a masked
    # cell is recovered exactly whenever its twin stays in the donor pool.
    rng = np.random.default_rng(3)
    base = rng.integers(1, 9, size=(60, len(CODED))).astype(float)
    rows = []
    for i, v in enumerate(base):
        for twin in (0, 1):
            rows.append((2 * i + twin, f"2020-01-01 00:00:{twin:02d}", *map(float, v)))
    schema = "listing_id long, ingested_at string, " + ", ".join(f"{c} double" for c in CODED)
    df = spark.createDataFrame(rows, schema).withColumn("ingested_at", F.to_timestamp("ingested_at"))
    df = df.withColumn("valid", F.lit(True))
    out, _ = holdout_repairs(df, fraction=0.4)
    res = out.toPandas()
    held = set(res["listing_id"])
    twins_kept = res[[(lid ^ 1) not in held for lid in res["listing_id"]]]
    assert len(twins_kept) > 0
    assert (twins_kept["copied_value"] == twins_kept["hidden_value"]).all()
