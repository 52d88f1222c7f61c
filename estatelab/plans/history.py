"""Every past state of each listing, from its deliveries and from corrections reported later."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelab.plans.corrections import CORRECTABLE, accepted, read_corrections
from estatelab.plans.listings import LISTING_COLUMNS, read_listings
from estatelab.session import job_dir

STATE = tuple(c for c in LISTING_COLUMNS if c not in ("listing_id", "ingested_at", "remarks"))


def listing_states(listings: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row for each listing and unbroken period in which its state stays the same.

    At any instant the state is the latest listed of the rows delivered so far, then the latest
    delivered, then that with the greatest values, with the corrections reported so far.  It can
    change only when a row arrives or a correction is reported, so only these instants are looked at.
    """
    rows = listings.select("listing_id", "ingested_at", *STATE).distinct()
    version = F.struct("listed_at", "ingested_at")
    arrivals = rows.groupBy("listing_id", F.col("ingested_at").alias("instant")).agg(F.max(version).alias("version"))
    reports = accepted(corrections).groupBy("listing_id", F.col("reported_at").alias("instant")).agg(
        *[F.max_by(F.when(F.col("target") == c, F.col("value")), F.when(F.col("target") == c, F.col("correction_id"))).alias(f"new_{c}") for c in CORRECTABLE])
    events = arrivals.unionByName(reports, allowMissingColumns=True).groupBy("listing_id", "instant").agg(
        F.max("version").alias("version"), *[F.max(f"new_{c}").alias(f"new_{c}") for c in CORRECTABLE])
    by_time = Window.partitionBy("listing_id").orderBy("instant")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.select("listing_id", "instant", F.max("version").over(so_far).alias("version"),
                          *[F.last(f"new_{c}", ignorenulls=True).over(so_far).alias(f"new_{c}") for c in CORRECTABLE])
    # Rows of one listing can share both times; their corrected values decide.
    tied = known.join(rows.withColumn("version", version), ["listing_id", "version"])
    kinds = dict(rows.dtypes)
    state = F.struct(*[(F.coalesce(F.col(f"new_{c}").cast(kinds[c]), F.col(c)) if c in CORRECTABLE else F.col(c)).alias(c) for c in STATE])
    states = tied.groupBy("listing_id", "instant").agg(F.max(state).alias("state"))
    before = F.lag("state").over(by_time)
    changes = states.withColumn("same", before.isNotNull() & before.eqNullSafe(F.col("state"))).where("not same")
    return changes.select("listing_id", F.col("instant").alias("valid_from"), F.lead("instant").over(by_time).alias("valid_to"), "state.*")


def known_at(history: DataFrame, instant) -> DataFrame:
    """The listing table as it was known at an instant: one row per listing delivered by then."""
    at = F.lit(instant).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")


def listing_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all listings, replacing an earlier one, and return it; see ``known_at``."""
    path = os.path.join(out_dir or job_dir(spark, source_dir, "listing_history"), "history")
    listing_states(read_listings(spark, source_dir), read_corrections(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
