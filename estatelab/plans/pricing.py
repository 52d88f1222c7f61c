"""Price checks: listings priced far from comparable ones, and what moves the price."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions.text import fold_ascii
from estatelab.operators.correlation import pearson_matrix
from estatelab.operators.joins import join_small, materialize
from estatelab.operators.ranking import ranked_values
from estatelab.plans.listings import CODED, FEATURES, LABEL, coded_listings, read_listings

PEER_COLUMNS = ("peer_bedrooms", "peer_unit", "peer_region")
FENCE = 3.0          # interquartile ranges beyond the quartiles
DEPENDENT = 1e-10    # least eigenvalue of the features' correlations that counts as independent


def _value_at(position: Column) -> Column:
    """Logarithm of the price at a 0-based position among the sorted prices of a group."""
    here = (F.col("below") <= position) & (position < F.col("below") + F.col("rows"))
    return F.max(F.when(here, F.log("price")))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings priced far below or above those with equal bedrooms, unit type and region.

    The bounds lie three interquartile ranges outside the quartiles of the peers'
    log prices.  A price of zero is low wherever peers exist.  Quartiles are exact:
    they come from ranks of distinct prices, so a large group isn't gathered anywhere.
    """
    listings = read_listings(spark, source_dir).select(
        "listing_id", "ingested_at", F.col("price").cast("double").alias("price"), F.col("bedrooms").alias(PEER_COLUMNS[0]),
        fold_ascii(F.col("unit_type")).alias(PEER_COLUMNS[1]), fold_ascii(F.col("region_name")).alias(PEER_COLUMNS[2]))
    judged = listings.where((F.col("price") >= 0) & ~F.isnan("price") & (F.col(PEER_COLUMNS[0]) >= 0))
    peers = judged.where("price > 0").dropna(subset=list(PEER_COLUMNS))
    ranked = ranked_values(peers.groupBy(*PEER_COLUMNS, "price").agg(F.count(F.lit(1)).alias("rows")), PEER_COLUMNS, "price", "rows")
    ends = {}
    for name, share in (("q1", 0.25), ("q3", 0.75)):
        position = (F.col("total") - 1) * F.lit(share)
        ends |= {f"{name}_low": _value_at(F.floor(position)), f"{name}_high": _value_at(F.ceil(position)),
                 f"{name}_part": F.max(position - F.floor(position))}
    quartiles = ranked.groupBy(*PEER_COLUMNS).agg(F.max("total").alias("peers"), *[e.alias(n) for n, e in ends.items()])
    q1, q3 = (F.col(f"{q}_low") + F.col(f"{q}_part") * (F.col(f"{q}_high") - F.col(f"{q}_low")) for q in ("q1", "q3"))
    bounds = quartiles.select(*PEER_COLUMNS, "peers", (q1 - FENCE * (q3 - q1)).alias("least"), (q3 + FENCE * (q3 - q1)).alias("most"))
    log = F.log("price")
    side = F.when((F.col("price") == 0) | (log < F.col("least")), "low").when(log > F.col("most"), "high")
    return join_small(judged, bounds, list(PEER_COLUMNS)).withColumn("side", side).where("side is not null").select(
        "listing_id", "ingested_at", "price", "side", F.col("peers").cast("long").alias("peers"),
        F.exp("least").alias("lower"), F.exp("most").alias("upper"))


def price_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of each feature on the price with the other nine held constant.

    Least squares over all valid listings, solved from the 11 x 11 correlations that
    one pass over the rows gives.  Constant features stay out and have nulls; so have
    all when the others depend on each other linearly.
    """
    rows = materialize(coded_listings(read_listings(spark, source_dir)).where("valid").select(*CODED))
    corr = {(r.col_x, r.col_y): r["corr"] for r in pearson_matrix(rows, CODED).collect()}
    spread = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.stddev_samp(c).alias(c) for c in CODED]).first()
    varying = [f for f in FEATURES if corr[f, f] is not None]
    found = {}
    matrix = np.array([[corr[a, b] for b in varying] for a in varying], float)
    if varying and np.linalg.eigvalsh(matrix)[0] > DEPENDENT:
        inverse = np.linalg.inv(matrix)
        constant = corr[LABEL, LABEL] is None
        effects = inverse @ np.array([0.0 if constant else corr[f, LABEL] for f in varying])
        for f, effect, vif in zip(varying, effects, np.diag(inverse)):
            found[f] = (float(effect * spread[LABEL] / spread[f]), None if constant else float(effect), max(1.0, float(vif)))
    return spark.createDataFrame([(f, spread["rows"], *found.get(f, (None, None, None))) for f in FEATURES],
                                 "feature string, n_rows long, coefficient double, std_coefficient double, vif double")
