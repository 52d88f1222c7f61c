"""Listing repair: replace every bad cell with the value of the most similar valid row.

The repair works on the eleven coded columns (eight numbers and three
category codes).  Donors are the valid rows; they also supply the mean and
sample deviation that scale every column.  For an invalid row, the usable
columns are its good columns with a nonzero deviation; its donor is the
valid row with the highest cosine over those scaled columns (compared at 9
decimals, ties to the lowest listing_id, then the earliest ingested_at).
Every bad cell takes the donor's unscaled value.

The search runs once per *distinct* invalid vector (repeats share a donor)
and its result is joined back to every invalid row, so repeats are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions import cells
from estatelab.operators.joins import evenly_spread, materialize
from estatelab.operators.relational import union_all, with_row_id
from estatelab.operators.scaling import ColumnStats, collect_stats, zscore
from estatelab.operators.similarity import nearest_donor
from estatelab.plans.listings import (CODED, CODES, SPLIT_SEED, TRAIN_FRACTION, coded_listings,
                                      read_listings)
from estatelab.functions.split import side as keyed_side


def _k(c: str) -> str:
    return f"__k_{c}"


@dataclass
class Repair:
    """The pieces of one repair run over a coded table.

    ``coded`` holds the key columns, the eleven CODED columns and ``valid``;
    ``donor_rows`` are the rows allowed to donate.  ``key_cols`` identify a
    row; tied donors go to the lowest key (long or timestamp columns).
    """
    coded: DataFrame
    donor_rows: DataFrame
    key_cols: tuple = ("listing_id", "ingested_at")
    cols: tuple = CODED
    approximate: bool = False

    def _key_as_long(self, c: str) -> Column:
        if self.coded.schema[c].dataType.typeName().startswith("timestamp"):
            return F.unix_micros(F.col(c))
        return F.col(c).cast("bigint")

    def _key_back(self, c: str) -> Column:
        dtype = self.coded.schema[c].dataType
        raw = F.col(f"donor___o_{c}")
        if dtype.typeName().startswith("timestamp"):
            return F.timestamp_micros(raw).cast(dtype)
        return raw.cast(dtype)

    @cached_property
    def stats(self) -> dict[str, ColumnStats]:
        return collect_stats(self.donor_rows, self.cols)

    @property
    def usable(self) -> list[str]:
        return [c for c in self.cols if self.stats[c].scalable]

    @cached_property
    def queries(self) -> DataFrame:
        """Distinct invalid vectors, materialized: raw values as key, z-scores with NaN where unusable."""
        invalid = self.coded.where(~F.col("valid")).select(*self.cols).distinct()
        z = [F.when(cells.bad(invalid, c), F.lit(float("nan"))).otherwise(zscore(c, self.stats[c]))
             .alias(f"__z_{c}") for c in self.usable]
        keyed = invalid.select(*[F.col(c).alias(_k(c)) for c in self.cols], *z)
        return with_row_id(keyed, "__qid")  # NaN keys never leave the JVM

    @cached_property
    def best(self) -> DataFrame:
        """Per distinct invalid vector: donor key columns (as longs), score and donor values."""
        usable = self.usable
        n_donors = self.stats[self.cols[0]].n
        qrows = self.queries
        order = [f"__o_{c}" for c in self.key_cols]
        if not usable or n_donors == 0:
            return qrows.select(*[_k(c) for c in self.cols]).limit(0).select(
                *[_k(c) for c in self.cols], *[F.lit(None).cast("bigint").alias(f"donor_{o}") for o in order],
                F.lit(None).cast("double").alias("score"),
                *[F.lit(None).cast("double").alias(f"donor_{c}") for c in self.cols])
        donors = self.donor_rows.select(
            *[self._key_as_long(c).alias(f"__o_{c}") for c in self.key_cols],
            *[zscore(c, self.stats[c]).alias(f"__z_{c}") for c in usable], *self.cols)
        zcols = [f"__z_{c}" for c in usable]
        found = nearest_donor(
            qrows, donors, key_cols=["__qid"], query_dims=zcols, donor_dims=zcols, order_cols=order,
            payload_cols=list(self.cols), n_donors=n_donors, exact=not self.approximate)
        # Materialized: the winners (one row per distinct invalid vector) feed the
        # repaired table, the log and the summary without re-running the search.
        return materialize(
            qrows.select("__qid", *[_k(c) for c in self.cols]).join(found, "__qid", "left").drop("__qid"))

    @cached_property
    def matched(self) -> DataFrame:
        """Every invalid row with its donor (null when none), repeats kept."""
        invalid = self.coded.where(~F.col("valid"))
        best = self.best
        cond = [invalid[c].eqNullSafe(best[_k(c)]) for c in self.cols]
        joined = invalid.join(best, cond, "left").drop(*[_k(c) for c in self.cols])
        return joined.withColumns({f"donor_{c}": self._key_back(c) for c in self.key_cols}) \
                     .drop(*[f"donor___o_{c}" for c in self.key_cols])


def _repaired_value(df: DataFrame, c: str, has_donor: Column) -> Column:
    return F.when(cells.bad(df, c) & has_donor, F.col(f"donor_{c}")).otherwise(F.col(c))


def build_repair(listings: DataFrame, train_only: bool = False, approximate: bool = False) -> Repair:
    """Repair inputs for the listing table (donors: valid rows, or valid training rows)."""
    coded = materialize(evenly_spread(coded_listings(listings)))  # statistics, queries, donors and results all read it
    if train_only:
        coded = coded.withColumn("side", keyed_side("listing_id", SPLIT_SEED, TRAIN_FRACTION))
        donors = coded.where(F.col("valid") & (F.col("side") == "train"))
    else:
        donors = coded.where(F.col("valid"))
    return Repair(coded=coded, donor_rows=donors, approximate=approximate)


def repaired_table(rep: Repair, keep=("listing_id",)) -> DataFrame:
    """One row per input row: valid rows unchanged, bad cells of invalid rows replaced."""
    keep = list(keep)
    valid = rep.coded.where(F.col("valid")).select(*keep, *rep.cols)
    m = rep.matched
    has_donor = F.col(f"donor_{rep.key_cols[0]}").isNotNull()
    fixed = m.select(*keep, *[_repaired_value(m, c, has_donor).alias(c) for c in rep.cols])
    return union_all(valid, fixed)


def nearest_donor_rows(rep: Repair) -> DataFrame:
    m = rep.matched
    return m.select("listing_id", "ingested_at", F.col("donor_listing_id").alias("donor_id"),
                    "donor_ingested_at", "score")


def donor_ties(rep: Repair) -> DataFrame:
    """Each invalid row's donor with its values, and how many different valid rows tied for it.

    Rows tie when score (at 9 decimals), listing_id and ingested_at are equal; the one
    with the smallest values, in column order, is the donor.
    """
    rows = with_row_id(rep.matched, "row")
    tied = rep.donor_rows.select(*[F.col(k).alias(f"tied_{k}") for k in rep.key_cols],
                                 *[F.col(c).alias(f"tied_{c}") for c in rep.cols]).distinct()
    own = {c: F.when(cells.bad(rows, c), 0.0).otherwise(zscore(c, rep.stats[c])) for c in rep.usable}

    def score(prefix: str) -> Column:
        other = {c: (F.col(f"{prefix}_{c}") - rep.stats[c].mean) / rep.stats[c].stddev for c in own}
        total = lambda terms: reduce(add, terms)
        length = F.sqrt(total([F.when(cells.bad(rows, c), 0.0).otherwise(other[c] * other[c]) for c in own]))
        cosine = total([own[c] * other[c] for c in own]) / F.sqrt(total([v * v for v in own.values()])) / F.nullif(length, F.lit(0.0))
        return F.floor(cosine * 1e9 + 0.5)

    counts = rows.join(tied, [F.col(f"donor_{k}") == F.col(f"tied_{k}") for k in rep.key_cols]) \
        .where(score("tied") == score("donor")).groupBy("row").agg(F.count(F.lit(1)).alias("tied_rows")) if own else \
        rows.select("row", F.lit(0).cast("long").alias("tied_rows")).limit(0)
    return rows.join(counts, "row", "left").select(
        "listing_id", "ingested_at", F.col("donor_listing_id").alias("donor_id"), "donor_ingested_at",
        F.coalesce("tied_rows", F.lit(0)).cast("long").alias("tied_rows"), *[f"donor_{c}" for c in rep.cols])


def repair_log_rows(rep: Repair) -> DataFrame:
    """One row per bad cell of each invalid row: old value, donor and copied value."""
    m = rep.matched
    entries = F.filter(F.array(*[
        F.struct(F.lit(c).alias("column_name"), cells.bad(m, c).alias("is_bad"),
                 F.col(c).alias("old_value"), F.col(f"donor_{c}").alias("new_value"))
        for c in rep.cols]), lambda e: e["is_bad"])
    keys = list(rep.key_cols)
    log = m.select(*keys, F.col(f"donor_{keys[0]}").alias("donor_id"), F.explode(entries).alias("e"))
    return log.select(*keys, _category_name(F.col("e.column_name")).alias("column_name"),
                      F.col("e.old_value").alias("old_value"), "donor_id",
                      F.when(F.col("donor_id").isNotNull(), F.col("e.new_value")).alias("new_value"))


def _category_name(c: Column) -> Column:
    """Report a code column under its category name (suburb_indexed -> suburb)."""
    out = c
    for code in CODES:
        out = F.when(c == F.lit(code), F.lit(code[: -len("_indexed")])).otherwise(out)
    return out


# ---------------------------------------------------------------- jobs

def nearest_donor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every invalid listing row, the most cosine-similar valid row and its score."""
    return nearest_donor_rows(build_repair(read_listings(spark, source_dir)))


def approx_nearest_donor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every invalid listing row, a near-best donor found without scoring every valid row.

    Only the groups of donors whose centres are most similar to a row are
    searched.  Same columns as the exact search; the score is the true cosine
    of the donor found.
    """
    return nearest_donor_rows(build_repair(read_listings(spark, source_dir), approximate=True))


def repair_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit table: each bad cell, its old value, the donor chosen and the value copied in."""
    return repair_log_rows(build_repair(read_listings(spark, source_dir)))


def repaired_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repaired eleven-column listing table (not written)."""
    return repaired_table(build_repair(read_listings(spark, source_dir)))


def repair_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per repair column: bad cells, cells repaired from a donor, cells left unrepaired."""
    log = repair_log_rows(build_repair(read_listings(spark, source_dir)))
    per = log.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("bad_cells"),
        F.count("donor_id").alias("repaired_cells"))
    names = [c[: -len("_indexed")] if c in CODES else c for c in CODED]
    all_cols = spark.createDataFrame([(n,) for n in names], "column_name string")
    out = all_cols.join(F.broadcast(per), "column_name", "left").select(
        "column_name", F.coalesce("bad_cells", F.lit(0)).cast("bigint").alias("bad_cells"),
        F.coalesce("repaired_cells", F.lit(0)).cast("bigint").alias("repaired_cells"))
    return out.withColumn("unrepaired_cells", F.col("bad_cells") - F.col("repaired_cells"))


def impute_with_training_donors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair all rows using only valid training-side rows as donors and for scaling."""
    rep = build_repair(read_listings(spark, source_dir), train_only=True)
    table = repaired_table(rep)
    return table.select("listing_id", keyed_side("listing_id", SPLIT_SEED, TRAIN_FRACTION).alias("side"),
                        *CODED)


REPAIRED_SCHEMA = "listing_id bigint, " + ", ".join(f"{c} double" for c in CODED)


def _quality_of(df: DataFrame, cols, stage: str) -> DataFrame:
    from estatelab.operators.profiling import quality_report
    return quality_report(df, cols).withColumn("stage", F.lit(stage))


def export_repaired_csv_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired table as headed CSV files and return them read back."""
    from estatelab.session import job_dir
    from estatelab.sources.csv_files import read_csv, write_csv
    out_dir = out_dir or job_dir(spark, source_dir, "export_repaired_csv")
    path = f"{out_dir}/repaired"
    write_csv(repaired_listings(spark, source_dir), path)
    return read_csv(spark, path, REPAIRED_SCHEMA)


def clean_listings_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning stage: profile, encode, split by validity, repair and export.

    Writes, below ``out_dir``: the profile (row count, column count, types),
    the distinct values of each text column, quality counts before and after
    the repair, the repair log, and the repaired table as headed CSV without
    an index column.  Returns the repaired table read back from the CSV.
    """
    from estatelab.operators.encoding import value_counts
    from estatelab.operators.profiling import profile_table
    from estatelab.plans.listings import CATEGORIES, REPAIR_COLUMNS
    from estatelab.session import job_dir
    from estatelab.sources.csv_files import read_csv, write_csv
    out_dir = out_dir or job_dir(spark, source_dir, "clean_listings")
    listings = read_listings(spark, source_dir)
    profile_table(listings).write.mode("overwrite").parquet(f"{out_dir}/profile")
    value_counts(listings, CATEGORIES).write.mode("overwrite").parquet(f"{out_dir}/distinct_values")
    rep = build_repair(listings)
    repair_log_rows(rep).write.mode("overwrite").parquet(f"{out_dir}/repair_log")
    path = f"{out_dir}/repaired"
    write_csv(repaired_table(rep), path)
    repaired = read_csv(spark, path, REPAIRED_SCHEMA)
    before = _quality_of(listings, REPAIR_COLUMNS, "before")
    after = _quality_of(repaired, CODED, "after")
    before.unionByName(after).write.mode("overwrite").parquet(f"{out_dir}/quality")
    return repaired
