"""Listing reports: current listings, lateness, approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.plans.listings import LISTING_COLUMNS, read_listings

MICROS_PER_DAY = 86_400_000_000
LATE_DAYS = 30
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def utc_day(ts: str) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def delay_micros() -> F.Column:
    return F.unix_micros("ingested_at") - F.unix_micros("listed_at")


def is_late(days: int = LATE_DAYS) -> F.Column:
    return delay_micros() > F.lit(days * MICROS_PER_DAY)


def dedupe_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per listing_id: its latest version (latest listed_at, then ingested_at).

    One aggregation keyed by listing_id; ``max_by`` is combined map-side, so
    a listing id with very many rows does not land whole on one task.
    """
    listings = read_listings(spark, source_dir)
    row = F.struct(*[F.col(c) for c in LISTING_COLUMNS])
    per = listings.groupBy("listing_id").agg(
        F.max_by(row, F.struct("listed_at", "ingested_at")).alias("r"),
        F.count_distinct("listed_at").alias("versions"),
        F.count(F.lit(1)).alias("copies"))
    return per.select(*[F.col(f"r.{c}").alias(c) for c in LISTING_COLUMNS], "versions", "copies")


def late_listing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC month of listing: rows, rows more than 30 days late, and the largest delay."""
    listings = read_listings(spark, source_dir).select("listed_at", "ingested_at")
    month = F.trunc(utc_day("listed_at"), "month")
    return listings.groupBy(month.alias("listing_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late()).alias("late_rows"),
        (F.max(delay_micros()) / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price deciles and quartiles per unit type (rank error under 0.01 n)."""
    listings = read_listings(spark, source_dir).select("unit_type", "price")
    priced = listings.where(F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") >= 0))
    per = priced.groupBy("unit_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", list(QUANTILES), QUANTILE_ACCURACY).alias("values"))
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return per.select("unit_type", F.posexplode(ps).alias("i", "p"), "n", "values") \
              .select("unit_type", "p", "n", F.col("values")[F.col("i")].alias("value"))


def approx_distinct_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and approximate distinct listing ids per region (HyperLogLog++)."""
    listings = read_listings(spark, source_dir).select("region_name", "listing_id")
    per = listings.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("listing_id", DISTINCT_RSD).alias("distinct_listings"))
    return per.select("region_name", "rows",
                      F.least(F.col("distinct_listings"), F.col("rows")).alias("distinct_listings"))
