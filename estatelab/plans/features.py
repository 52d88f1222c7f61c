"""Feature preparation jobs: category codes, feature arrays, keyed splits, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions.cells import null_to_nan
from estatelab.functions.split import TEST, TRAIN
from estatelab.operators.encoding import apply_codes
from estatelab.operators.scaling import collect_stats, standardize
from estatelab.plans.listings import (CATEGORIES, CODE_SUFFIX, FEATURES, NUMERIC, coded_listings,
                                      listing_codes, read_listings, with_side)


def category_code_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code of each category value: rank by descending row count, ties by code point."""
    return listing_codes(read_listings(spark, source_dir))


def index_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing row with the codes of its suburb, unit type and region."""
    listings = read_listings(spark, source_dir)
    coded = apply_codes(listings.select("listing_id", "ingested_at", *CATEGORIES),
                        listing_codes(listings), CATEGORIES, CODE_SUFFIX)
    return coded.select("listing_id", "ingested_at", *[f"{c}{CODE_SUFFIX}" for c in CATEGORIES])


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten model features of every row as one array; null becomes NaN."""
    coded = coded_listings(read_listings(spark, source_dir))
    return coded.select("listing_id", "ingested_at",
                        F.array(*[null_to_nan(c) for c in FEATURES]).alias("features"))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Side of every row by the keyed 80/20 rule on listing_id (seed 17)."""
    return with_side(read_listings(spark, source_dir).select("listing_id", "ingested_at"))


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct listings, priced rows and mean price of each side."""
    listings = with_side(read_listings(spark, source_dir).select("listing_id", "price"))
    priced = F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") >= 0)
    per = listings.groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_if(priced).alias("priced_rows"),
        F.avg(F.when(priced, F.col("price"))).alias("mean_price"))
    sides = spark.createDataFrame([(TRAIN,), (TEST,)], "side string")
    out = sides.join(F.broadcast(per), "side", "left")
    return out.select("side", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                      F.coalesce("priced_rows", F.lit(0)).cast("bigint").alias("priced_rows"),
                      "mean_price")


def standardize_train_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sides scaled with statistics of the training side's non-missing cells."""
    listings = with_side(read_listings(spark, source_dir).select("listing_id", "ingested_at", *NUMERIC))
    stats = collect_stats(listings.where(F.col("side") == TRAIN), NUMERIC)
    out = standardize(listings, NUMERIC, stats)
    return out.select("listing_id", "ingested_at", "side", *[f"{c}_norm" for c in NUMERIC])


def valid_coded_with_side(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded listings with side, restricted to valid rows (the model's rows)."""
    coded = with_side(coded_listings(read_listings(spark, source_dir)))
    return coded.where(F.col("valid"))

