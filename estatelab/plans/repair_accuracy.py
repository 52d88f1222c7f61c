"""How well the similarity repair recovers values it cannot see.

The listing table has no ground truth for its bad cells, so the repair's
accuracy is measured on cells whose value *is* known.  A keyed sample of
listings among the valid rows is held out: every version of a held-out
listing loses one of its eleven coded cells (the masked column is also picked
by a hash of the row key, so the choice is the same on any cluster layout).
The remaining valid rows are the only donors and supply the scaling
statistics, so neither a held-out row nor another version of the same
listing can donate to it.  The masked rows then go through the same donor
search as real invalid rows, and the copied values are compared with the
hidden ones, per column.

Mean imputation (the donor pool's mean) is reported beside the repair as the
baseline a similarity repair should beat.

Scale: the sample and the mask are pure column expressions of the key, the
search is the donor search of the repair, and the report is one
partially aggregated ``groupBy`` on eleven column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions.split import key_fraction
from estatelab.plans.cleaning import Repair, _category_name
from estatelab.plans.listings import CODED, CODES, coded_listings, read_listings

HOLDOUT_SEED = 29
HOLDOUT_FRACTION = 0.05


def _pick(values: list[Column], index: Column) -> Column:
    """The element of ``values`` at the 0-based ``index``."""
    return F.element_at(F.array(*values), index + F.lit(1))


def masked_probes(coded: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED,
                  cols=CODED) -> tuple[DataFrame, DataFrame]:
    """(probes, donors) from a coded table with a ``valid`` flag.

    ``probes`` are the held-out valid rows with one cell set to null, marked
    invalid, plus ``masked_column`` and ``hidden_value``; ``donors`` are the
    other valid rows.
    """
    cols = list(cols)
    valid = coded.where(F.col("valid"))
    held = key_fraction("listing_id", seed) < F.lit(fraction)
    row_key = F.concat_ws("|", F.col("listing_id").cast("string"), F.col("ingested_at").cast("string"))
    mask = F.least(F.floor(key_fraction(row_key, seed + 1) * F.lit(len(cols))).cast("int"),
                   F.lit(len(cols) - 1))
    probes = valid.where(held).withColumn("__mask", mask)
    probes = probes.select(
        "listing_id", "ingested_at",
        _pick([F.lit(c) for c in cols], F.col("__mask")).alias("masked_column"),
        _pick([F.col(c).cast("double") for c in cols], F.col("__mask")).alias("hidden_value"),
        *[F.when(F.col("__mask") == F.lit(i), F.lit(None).cast(coded.schema[c].dataType))
          .otherwise(F.col(c)).alias(c) for i, c in enumerate(cols)],
        F.lit(False).alias("valid"))
    return probes, valid.where(~held)


def holdout_repairs(coded: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED,
                    approximate: bool = False) -> tuple[DataFrame, Repair]:
    """One row per masked cell: key, column, hidden value, copied value (null without a donor)."""
    probes, donors = masked_probes(coded, fraction, seed)
    rep = Repair(coded=probes, donor_rows=donors, approximate=approximate)
    m = rep.matched
    has_donor = F.col("donor_listing_id").isNotNull()
    copied = _pick([F.col(f"donor_{c}").cast("double") for c in CODED],
                   F.array_position(F.array(*[F.lit(c) for c in CODED]), F.col("masked_column"))
                   .cast("int") - F.lit(1))
    rows = m.select("listing_id", "ingested_at", "masked_column", "hidden_value",
                    F.when(has_donor, copied).alias("copied_value"))
    return rows, rep


def accuracy_report(rows: DataFrame, rep: Repair, spark: SparkSession) -> DataFrame:
    """Per repair column: cells masked and repaired, exact recoveries and errors.

    Errors are given for the eight numbers only: category codes are frequency
    ranks, so a distance between codes means nothing and only exact recovery
    counts for suburb, unit type and region.
    """
    means = spark.createDataFrame([(c, rep.stats[c].mean) for c in CODED],
                                  "masked_column string, pool_mean double")
    err = F.col("copied_value") - F.col("hidden_value")
    base_err = F.col("pool_mean") - F.col("hidden_value")
    per = rows.join(F.broadcast(means), "masked_column").groupBy("masked_column").agg(
        F.count(F.lit(1)).alias("masked_cells"),
        F.count("copied_value").alias("repaired_cells"),
        F.count_if(F.col("copied_value") == F.col("hidden_value")).alias("exact_matches"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(base_err)).alias("mean_imputation_abs_error"))
    names = spark.createDataFrame([(c,) for c in CODED], "masked_column string")
    out = names.join(F.broadcast(per), "masked_column", "left")
    numeric = ~F.col("masked_column").isin(*CODES)
    return out.select(
        _category_name(F.col("masked_column")).alias("column_name"),
        F.coalesce("masked_cells", F.lit(0)).cast("bigint").alias("masked_cells"),
        F.coalesce("repaired_cells", F.lit(0)).cast("bigint").alias("repaired_cells"),
        F.coalesce("exact_matches", F.lit(0)).cast("bigint").alias("exact_matches"),
        F.try_divide(F.col("exact_matches"), F.col("repaired_cells")).alias("exact_match_rate"),
        *[F.when(numeric, F.col(c)).alias(c) for c in ("mean_abs_error", "rmse", "mean_imputation_abs_error")])


def repair_holdout_accuracy(spark: SparkSession, source_dir: str, fraction: float = HOLDOUT_FRACTION,
                            seed: int = HOLDOUT_SEED, approximate: bool = False) -> DataFrame:
    """Accuracy of the similarity repair on a held-out sample of known-good cells, per column."""
    coded = coded_listings(read_listings(spark, source_dir))
    rows, rep = holdout_repairs(coded, fraction, seed, approximate)
    return accuracy_report(rows, rep, spark)


__all__ = ["HOLDOUT_FRACTION", "HOLDOUT_SEED", "accuracy_report", "holdout_repairs",
           "masked_probes", "repair_holdout_accuracy"]
