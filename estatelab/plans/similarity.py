"""Listing similarity jobs: cosine scores against a query, top-k, re-listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelab.functions.vectors import cosine_columns, cosine_to_constant
from estatelab.operators.scaling import collect_stats, zscore
from estatelab.operators.similarity import cosine_to_query as add_cosine
from estatelab.operators.similarity import top_k_to_query
from estatelab.plans.listings import CODED, coded_listings, read_listings

QUERY_COLUMNS = ("price", "distance", "bedrooms", "bathrooms", "garages", "lot_size")
# The example query listing: price, distance, bedrooms, bathrooms, garages, lot_size.
EXAMPLE_QUERY = (800000.0, 10.0, 3.0, 2.0, 1.0, 0.15)
TOP_K = 10


def cosine_to_query(spark: SparkSession, source_dir: str, query=EXAMPLE_QUERY) -> DataFrame:
    """Cosine of every listing's six raw numbers with one query vector."""
    listings = read_listings(spark, source_dir).select("listing_id", "ingested_at", *QUERY_COLUMNS)
    return add_cosine(listings, QUERY_COLUMNS, query).select("listing_id", "ingested_at", "score")


def _valid_coded(spark, source_dir):
    return coded_listings(read_listings(spark, source_dir)).where(F.col("valid"))


def _first_valid(valid: DataFrame):
    """The valid row with the lowest listing_id, then earliest ingested_at (one row)."""
    rows = (valid.orderBy("listing_id", "ingested_at").limit(1)
            .withColumn("__us", F.unix_micros("ingested_at")).collect())
    return rows[0] if rows else None


def row_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid row's cosine with the first valid row, on raw and on scaled values."""
    valid = _valid_coded(spark, source_dir)
    stats = collect_stats(valid, CODED)
    usable = [c for c in CODED if stats[c].scalable]
    q = _first_valid(valid)
    if q is None:
        return valid.select("listing_id", "ingested_at", F.lit(None).cast("double").alias("raw_score"),
                            F.lit(None).cast("double").alias("scaled_score"))
    raw = cosine_to_constant([F.col(c) for c in CODED], [q[c] for c in CODED])
    if usable:
        qz = [(q[c] - stats[c].mean) / stats[c].stddev for c in usable]
        scaled = cosine_to_constant([zscore(c, stats[c]) for c in usable], qz)
    else:
        scaled = F.lit(None).cast("double")
    return valid.select("listing_id", "ingested_at", raw.alias("raw_score"), scaled.alias("scaled_score"))


def top_similar_listings(spark: SparkSession, source_dir: str, k: int = TOP_K) -> DataFrame:
    """The k valid rows most similar to the first valid row by cosine over scaled columns."""
    valid = _valid_coded(spark, source_dir)
    stats = collect_stats(valid, CODED)
    usable = [c for c in CODED if stats[c].scalable]
    q = _first_valid(valid)
    empty = spark.createDataFrame([], "rank int, listing_id bigint, ingested_at timestamp, score double")
    if q is None or not usable:
        return empty
    scaled = valid.select("listing_id", "ingested_at",
                          *[zscore(c, stats[c]).alias(f"z_{c}") for c in usable])
    qz = [(q[c] - stats[c].mean) / stats[c].stddev for c in usable]
    # The query row itself scores 1 and sorts first, so the top k + 1 minus its first row
    # are the k best other rows (its exact repeats stay candidates).
    top = top_k_to_query(scaled, [f"z_{c}" for c in usable], qz, k + 1, ["listing_id", "ingested_at"])
    order = Window.orderBy(F.desc(F.floor(F.col("score") * F.lit(1e9) + F.lit(0.5))),
                           "listing_id", "ingested_at")
    ranked = top.withColumn("__pos", F.row_number().over(order))
    first_is_query = ((F.col("listing_id") == F.lit(q["listing_id"]))
                      & (F.unix_micros("ingested_at") == F.lit(q["__us"])))
    ranked = ranked.withColumn("__drop", (F.col("__pos") == 1) & first_is_query)
    kept = ranked.where(~F.col("__drop"))
    out = kept.withColumn("rank", F.row_number().over(Window.orderBy("__pos")).cast("int"))
    return out.where(F.col("rank") <= k).select("rank", "listing_id", "ingested_at", "score")


def relisting_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cosine between the first and latest listed version of each re-listed property."""
    listings = read_listings(spark, source_dir)
    nums = [F.col(c).cast("double").alias(c) for c in QUERY_COLUMNS]
    vals = F.struct(*nums, F.col("listed_at"))
    # Rows equal in listed_at and ingested_at are told apart by their values
    # (smallest first for the first version, largest for the latest), so the
    # choice never depends on row order.
    per = listings.groupBy("listing_id").agg(
        F.count_distinct("listed_at").alias("versions"),
        F.min_by(vals, F.struct(F.col("listed_at"), F.col("ingested_at"), *nums)).alias("first"),
        F.max_by(vals, F.struct(F.col("listed_at"), (-F.unix_micros("ingested_at")).alias("neg_ing"),
                                *nums)).alias("last"))
    per = per.where(F.col("versions") >= 2)
    cos = cosine_columns([F.col(f"first.{c}") for c in QUERY_COLUMNS],
                         [F.col(f"last.{c}") for c in QUERY_COLUMNS])
    return per.select("listing_id", F.col("first.listed_at").alias("first_listed_at"),
                      F.col("last.listed_at").alias("last_listed_at"), cos.alias("cosine"))
