"""Jobs that check listings against the suburb registry.

A listing's suburb matches the registry name equal to it after trimming,
Unicode NFC normalization and case folding.  Folding needs Python
(``unicodedata``), so it runs on the *distinct* spellings only: the result is
a spelling -> registry map whose size follows the number of spellings, not
rows.  The map is materialized, counted and broadcast when within the limit,
so the listing table is never shuffled for the lookup and a suburb holding a
third of all rows costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions import cells
from estatelab.functions.text import fold_ascii, fold_name
from estatelab.operators.joins import join_small
from estatelab.plans.listings import REPAIR_COLUMNS, read_listings, read_table
from estatelab.session import ship_package

ISSUE_UNKNOWN = "unknown_suburb"


def read_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "suburb_registry")


def suburb_map(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """(suburb spelling, reg_suburb_id, reg_suburb, reg_region, reg_zipcode, reg_property_count).

    One row per distinct non-null spelling in ``listings``; registry columns
    are null when the spelling matches no registry name.
    """
    ship_package(listings.sparkSession)
    spellings = listings.select("suburb").where(F.col("suburb").isNotNull()).distinct()
    folded = spellings.withColumn("__fold", fold_name(F.col("suburb")))
    reg = registry.select(
        F.col("suburb_id").alias("reg_suburb_id"), F.col("suburb").alias("reg_suburb"),
        F.col("region_name").alias("reg_region"), F.col("zipcode").alias("reg_zipcode"),
        F.col("property_count").alias("reg_property_count"),
        fold_name(F.col("suburb")).alias("__fold"))
    return join_small(folded, reg, "__fold", "left").drop("__fold")


def with_registry(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Listings with the registry columns of their suburb (null when null or unmatched)."""
    return join_small(listings, suburb_map(listings, registry), "suburb", "left")


def region_map(registry: DataFrame) -> DataFrame:
    """(folded region, canonical region) from the registry's distinct regions."""
    return registry.select(F.col("region_name").alias("canon_region")).distinct() \
                   .withColumn("__rfold", fold_ascii(F.col("canon_region")))


def canonical_names(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Listings with canonical suburb, unit type and region (null when unknown), and the suburb's registry columns."""
    joined = with_registry(listings, registry)
    joined = join_small(joined.withColumn("__rfold", fold_ascii(F.col("region_name"))),
                        region_map(registry), "__rfold", "left")
    unit = F.lower(F.trim("unit_type"))
    return joined.withColumns({"suburb": F.col("reg_suburb"), "unit_type": F.when(unit != "", unit),
                               "region_name": F.col("canon_region")}).drop("__rfold", "canon_region")


def canonicalize_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical suburb, unit type and region spellings for every listing row."""
    listings = read_listings(spark, source_dir).select(
        "listing_id", "ingested_at", "suburb", "unit_type", "region_name")
    return canonical_names(listings, read_registry(spark, source_dir)).select(
        "listing_id", "ingested_at", "suburb", "unit_type", "region_name",
        F.col("suburb").isNotNull().alias("matched"))


def registry_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose suburb is unknown or whose region, zip code or property count disagree."""
    listings = read_listings(spark, source_dir).select(
        "listing_id", "ingested_at", "suburb", "region_name", "zipcode", "property_count")
    j = with_registry(listings, read_registry(spark, source_dir))
    matched = F.col("reg_suburb").isNotNull()
    issues = F.array(
        F.struct(F.lit(ISSUE_UNKNOWN).alias("issue"),
                 (F.col("suburb").isNotNull() & ~matched).alias("hit"),
                 F.trim("suburb").alias("listed_value"), F.lit(None).cast("string").alias("registry_value")),
        F.struct(F.lit("region").alias("issue"),
                 F.coalesce(matched & F.col("region_name").isNotNull()
                            & (fold_ascii(F.col("region_name")) != fold_ascii(F.col("reg_region"))), F.lit(False)).alias("hit"),
                 F.trim("region_name").alias("listed_value"), F.col("reg_region").alias("registry_value")),
        F.struct(F.lit("zipcode").alias("issue"),
                 F.coalesce(matched & (F.col("zipcode") != F.col("reg_zipcode")), F.lit(False)).alias("hit"),
                 F.col("zipcode").cast("string").alias("listed_value"),
                 F.col("reg_zipcode").cast("string").alias("registry_value")),
        F.struct(F.lit("property_count").alias("issue"),
                 F.coalesce(matched & (F.col("property_count") != F.col("reg_property_count")), F.lit(False)).alias("hit"),
                 F.col("property_count").cast("string").alias("listed_value"),
                 F.col("reg_property_count").cast("string").alias("registry_value")))
    found = j.select("listing_id", "ingested_at", F.explode(F.filter(issues, lambda e: e["hit"])).alias("e"))
    return found.select("listing_id", "ingested_at", "e.issue", "e.listed_value", "e.registry_value")


def listing_quality_by_suburb(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, invalid rows and bad cells per canonical suburb (null for unmatched)."""
    listings = read_listings(spark, source_dir)
    j = with_registry(listings.select(*REPAIR_COLUMNS), read_registry(spark, source_dir))
    bad_cells = cells.count_true([cells.bad(j, c) for c in REPAIR_COLUMNS])
    return j.groupBy(F.col("reg_suburb").alias("suburb"), F.col("reg_region").alias("region_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_cells > 0).alias("invalid_rows"),
        F.coalesce(F.sum(bad_cells.cast("bigint")), F.lit(0)).alias("bad_cells"))


def suburb_price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and level of valid prices per registry suburb, registry suburbs without listings included.

    Listings are aggregated per matched suburb first (map-side combined), so
    the registry join sees one row per suburb.
    """
    registry = read_registry(spark, source_dir)
    listings = read_listings(spark, source_dir).select("suburb", "price")
    j = with_registry(listings, registry)
    ok = F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") >= 0)
    price = F.when(ok, F.col("price"))
    per = j.where(F.col("reg_suburb_id").isNotNull()).groupBy("reg_suburb_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count(price).alias("priced"),
        F.avg(price).alias("mean_price"), F.min(price).alias("min_price"), F.max(price).alias("max_price"))
    out = registry.join(per, registry["suburb_id"] == per["reg_suburb_id"], "left")
    return out.select("suburb_id", "suburb", "region_name", "property_count",
                      F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                      F.coalesce("priced", F.lit(0)).cast("bigint").alias("priced"),
                      "mean_price", "min_price", "max_price")
