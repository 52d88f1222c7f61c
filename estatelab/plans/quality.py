"""Listing profiling and data-quality jobs.

Every job takes a SparkSession and the folder holding the listing tables
and returns a DataFrame; none collects the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.operators import profiling, relational
from estatelab.operators.encoding import value_counts
from estatelab.operators.scaling import collect_stats, standardize, stats_frame
from estatelab.plans.listings import (CATEGORIES, NUMERIC, REPAIR_COLUMNS, read_listings,
                                      valid_rows)


def profile_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column count and each column's name, position, type and null count."""
    return profiling.profile_table(read_listings(spark, source_dir))


def distinct_category_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of each text category column with row counts (null is a value)."""
    return value_counts(read_listings(spark, source_dir), CATEGORIES)


def suburb_dependency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per suburb spelling: does it determine a single property count?"""
    return profiling.dependency_check(read_listings(spark, source_dir), "suburb", "property_count")


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, negative, invalid and valid row counts and bad cells, in one row."""
    return profiling.quality_report(read_listings(spark, source_dir), REPAIR_COLUMNS)


def rows_with_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows with a null or NaN in any repairable column."""
    return relational.rows_with_missing(read_listings(spark, source_dir), REPAIR_COLUMNS)


def rows_with_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows with a value below zero in any numeric column."""
    return relational.rows_with_negatives(read_listings(spark, source_dir), NUMERIC)


def drop_missing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows with no null or NaN in the repairable columns (negatives kept)."""
    return relational.drop_missing_rows(read_listings(spark, source_dir), REPAIR_COLUMNS)


def split_by_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing row once, flagged valid (donor) or invalid (to repair)."""
    return relational.split_by_validity(read_listings(spark, source_dir), REPAIR_COLUMNS)


def invalid_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bad cell: row, column, bad value and reason (null, nan or negative)."""
    return profiling.invalid_cells(read_listings(spark, source_dir), ["listing_id", "ingested_at"],
                                   REPAIR_COLUMNS)


def column_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sample deviation of each numeric column over the valid rows."""
    return stats_frame(valid_rows(read_listings(spark, source_dir)), NUMERIC)


def summarize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of valid rows, raw and standardized."""
    valid = valid_rows(read_listings(spark, source_dir)).select(*NUMERIC)
    stats = collect_stats(valid, NUMERIC)
    raw = profiling.summarize(valid, NUMERIC, "raw")
    scaled_df = standardize(valid, NUMERIC, stats, "__z").select(
        *[F.col(f"{c}__z").alias(c) for c in NUMERIC])
    scaled = profiling.summarize(scaled_df, NUMERIC, "scaled")
    return raw.unionByName(scaled)


def standardize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing row's numeric columns as z-scores of the valid rows' statistics."""
    listings = read_listings(spark, source_dir)
    stats = collect_stats(valid_rows(listings), NUMERIC)
    out = standardize(listings.select("listing_id", "ingested_at", *NUMERIC), NUMERIC, stats)
    return out.select("listing_id", "ingested_at", *[f"{c}_norm" for c in NUMERIC])


def max_price_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listing row holding the highest price (ties: lowest id, earliest ingestion)."""
    top = profiling.argmax_row(read_listings(spark, source_dir), "price", ["listing_id", "ingested_at"])
    return top.select("listing_id", "ingested_at", "suburb", "unit_type",
                      F.col("price").alias("max_price"))


def lookup_corrected_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows that received at least one correction, with the correction count."""
    from estatelab.plans.listings import read_table
    listings = read_listings(spark, source_dir)
    ids = read_table(spark, source_dir, "cell_corrections").select("listing_id")
    return relational.lookup_by_id(listings, "listing_id", ids, "n_corrections")
