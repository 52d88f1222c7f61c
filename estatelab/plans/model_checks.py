"""Checks of a saved price model: where its errors come from, and whether new listings still resemble its training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions import cells
from estatelab.functions.split import TEST, TRAIN
from estatelab.operators import regression as reg
from estatelab.operators.joins import join_small, materialize
from estatelab.operators.ranking import ranked_values
from estatelab.operators.relational import union_all
from estatelab.plans.ingest import parsed_lines
from estatelab.plans.listings import CATEGORIES, CODED, LABEL, NUMERIC, coded_listings, read_listings, valid_rows, with_side
from estatelab.plans.modeling import load_price_model, save_price_model
from estatelab.session import job_dir
from estatelab.sources.exports import typed_listings


def price_error_sources(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Errors of the saved price model on test listings, by region, unit type, bedrooms and tenth of the prices.

    ``model_dir`` holds a model from ``save_price_model``; without it, one is fitted and saved first.
    error_share is a group's part of all squared errors.
    """
    model, codes = load_price_model(spark, model_dir or save_price_model(spark, source_dir, job_dir(spark, source_dir, "price_model")))
    rows = with_side(coded_listings(read_listings(spark, source_dir), codes)).where(F.col("valid") & (F.col("side") == TEST))
    scored = materialize(reg.predict(model, rows).select(*CODED, "prediction"))
    for name in ("region_name", "unit_type"):
        names = codes.where(F.col("column_name") == name).select(F.col("code").alias(f"{name}_indexed"), F.lower(F.trim("value")).alias(name))
        scored = join_small(scored, names, f"{name}_indexed")
    # Rows up to and with each price, from ranks of distinct prices.
    prices = scored.groupBy(F.lit("all").alias("rows"), LABEL).agg(F.count(F.lit(1)).alias("n"))
    tenth = F.ceil((F.col("below") + F.col("n")) * 10 / F.col("total"))
    tenths = ranked_values(prices, ["rows"], LABEL, "n").select(LABEL, tenth.cast("long").cast("string").alias("price_tenth"))
    scored = join_small(scored, tenths, LABEL).withColumn("bedrooms", F.col("bedrooms").cast("long").cast("string"))
    groups = F.inline(F.array(*[F.struct(F.lit(c).alias("breakdown"), F.col(c).alias("value")) for c in ("region_name", "unit_type", "bedrooms", "price_tenth")]))
    error = F.col("prediction") - F.col(LABEL)
    found = materialize(scored.select(F.col(LABEL), error.alias("error"), groups).groupBy("breakdown", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("mean_price"), F.avg("error").alias("bias"), F.sum(F.col("error") * F.col("error")).alias("squares")))
    whole = found.groupBy("breakdown").agg(F.sum("squares").alias("all_squares"))
    return found.join(F.broadcast(whole), "breakdown").select("breakdown", "value", "rows", "mean_price", "bias", F.sqrt(F.col("squares") / F.col("rows")).alias("rmse"),
                                                              (F.col("squares") / F.col("all_squares")).alias("error_share"))


def _value_counts(df: DataFrame, cols, kind: str, side: str) -> DataFrame:
    """(column_name, value, base, new): how often one side has each usable value."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(~cells.bad(df, c), F.col(c).cast(kind)).alias("value")) for c in cols])
    counts = df.select(F.inline(F.filter(entries, lambda e: e["value"].isNotNull()))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("column_name", "value", *[(F.col("n") if s == side else F.lit(0)).cast("long").alias(s) for s in ("base", "new")])


def value_drift(base: DataFrame, new: DataFrame, numbers, texts) -> DataFrame:
    """Per column: usable new cells, how far their distribution is from the base's, and the share beyond it.

    Numbers are compared by the greatest difference of their cumulative shares, texts by half
    the sum of all differences.  Cumulative counts come from ranges of distinct values.
    """
    def counts(cols, kind: str) -> DataFrame:
        both = union_all(_value_counts(base, cols, kind, "base"), _value_counts(new, cols, kind, "new"))
        return materialize(both.groupBy("column_name", "value").agg(F.sum("base").alias("base"), F.sum("new").alias("new")))

    ranked = counts(numbers, "double")
    for side in ("base", "new"):
        ranked = ranked_values(ranked, ["column_name"], "value", side).drop("dense", "distinct")
        ranked = ranked.withColumnsRenamed({"below": f"below_{side}", "total": f"all_{side}"})
    in_base = F.col("base") > 0
    ranges = ranked.groupBy("column_name").agg(F.min(F.when(in_base, F.col("value"))).alias("least"), F.max(F.when(in_base, F.col("value"))).alias("most"))
    part = lambda side: (F.col(f"below_{side}") + F.col(side)) / F.nullif(F.col(f"all_{side}"), F.lit(0))
    beyond = (F.col("value") < F.col("least")) | (F.col("value") > F.col("most"))
    of_numbers = ranked.join(F.broadcast(ranges), "column_name").groupBy("column_name").agg(
        F.max(F.abs(part("base") - part("new"))).alias("shift"), F.sum("base").alias("all_base"), F.sum("new").alias("usable_rows"), F.sum(F.when(beyond, F.col("new")).otherwise(0)).alias("unseen"))
    words = counts(texts, "string")
    totals = words.groupBy("column_name").agg(F.sum("base").alias("total_base"), F.sum("new").alias("total_new"))
    share = lambda side: F.col(side) / F.nullif(F.col(f"total_{side}"), F.lit(0))
    of_texts = words.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        (F.sum(F.abs(share("base") - share("new"))) / 2).alias("shift"), F.sum("base").alias("all_base"), F.sum("new").alias("usable_rows"), F.sum(F.when(~in_base, F.col("new")).otherwise(0)).alias("unseen"))
    compared = (F.col("all_base") > 0) & (F.col("usable_rows") > 0)
    return of_numbers.unionByName(of_texts).select("column_name", "usable_rows", F.when(compared, F.col("shift")).alias("shift"),
                                                   F.when(compared, F.col("unseen") / F.col("usable_rows")).alias("unseen_share"))


def export_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare delivered export lines with the listings that the price model was trained on, column by column."""
    base = materialize(with_side(valid_rows(read_listings(spark, source_dir))).where(F.col("side") == TRAIN).select(*NUMERIC, *CATEGORIES))
    new = materialize(typed_listings(parsed_lines(spark, source_dir)).select(*NUMERIC, *CATEGORIES))
    columns = spark.createDataFrame([(c, base.count(), new.count()) for c in (*NUMERIC, *CATEGORIES)], "column_name string, base_rows long, new_rows long")
    return columns.join(value_drift(base, new, NUMERIC, CATEGORIES), "column_name", "left").fillna(0, ["usable_rows"]).select(
        "column_name", "base_rows", "new_rows", "usable_rows", "shift", "unseen_share")
