"""The listing data model shared by all listing jobs.

Listings carry eight numeric columns and three text categories.  The repair
jobs treat all eleven as repairable: the categories through their frequency
codes.  Rows have no unique key: ``listing_id`` repeats for re-listings and
exact repeats of a row occur, so jobs identify a source row by its values and
keep repeats as often as they occur.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions import cells
from estatelab.functions.split import side as keyed_side
from estatelab.operators.encoding import apply_codes, category_codes

NUMERIC = ("price", "distance", "zipcode", "bedrooms", "bathrooms", "garages",
           "lot_size", "property_count")
CATEGORIES = ("suburb", "unit_type", "region_name")
# The eleven columns checked for bad cells.
REPAIR_COLUMNS = NUMERIC + CATEGORIES
CODE_SUFFIX = "_indexed"
CODES = tuple(f"{c}{CODE_SUFFIX}" for c in CATEGORIES)
# The eleven numeric columns of the coded table, in output order.
CODED = NUMERIC + CODES
LABEL = "price"
# Features of the all-feature price model, in order.
FEATURES = ("distance", "zipcode", "bedrooms", "bathrooms", "garages", "lot_size",
            "property_count") + CODES
SINGLE_FEATURE = "bathrooms"
INTEGER_COLUMNS = ("zipcode", "bedrooms", "bathrooms", "garages", "property_count")
LISTING_COLUMNS = ("listing_id", "suburb", "unit_type", "price", "distance", "zipcode",
                   "bedrooms", "bathrooms", "garages", "lot_size", "region_name",
                   "property_count", "listed_at", "ingested_at", "remarks")
ROW_ID = ("listing_id", "ingested_at")
SPLIT_SEED = 17
TRAIN_FRACTION = 0.8


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the source folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def read_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "house_listings")


def valid_flag(df: DataFrame) -> "F.Column":
    """True when none of the eleven repair columns holds a bad cell."""
    return ~cells.any_bad(df, REPAIR_COLUMNS)


def valid_rows(df: DataFrame) -> DataFrame:
    return df.where(valid_flag(df))


def with_side(df: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    return df.withColumn("side", keyed_side("listing_id", seed, train_fraction))


def listing_codes(listings: DataFrame) -> DataFrame:
    """Code map of the three category columns over all listing rows."""
    return category_codes(listings, CATEGORIES)


def coded_table(df: DataFrame, key_cols, codes: DataFrame) -> DataFrame:
    """Key columns, the eight numbers as doubles, the three category codes, and ``valid``.

    A row is valid when none of its eleven coded cells is null, NaN or below
    zero (a null or unknown category has a null code, so it is bad too).
    """
    slim = df.select(*key_cols, *NUMERIC, *CATEGORIES)
    coded = apply_codes(slim, codes, CATEGORIES, CODE_SUFFIX)
    coded = coded.select(*key_cols, *[F.col(c).cast("double").alias(c) for c in NUMERIC], *CODES)
    return coded.withColumn("valid", ~cells.any_bad(coded, CODED))


def coded_listings(listings: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Listings coded for repair and modelling, keyed by listing_id, listed_at and ingested_at."""
    if codes is None:
        codes = listing_codes(listings)
    return coded_table(listings, ("listing_id", "listed_at", "ingested_at"), codes)
