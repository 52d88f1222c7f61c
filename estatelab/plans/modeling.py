"""Price models: keyed split, random-forest fits, scoring, errors and tuning.

Model rows are the valid coded listings (all eleven repair columns present,
not NaN, not below zero), split by the keyed MD5 rule on listing_id.  Model
A uses the ten features, model B bathrooms alone.  Model rows are
materialized once and spread over all cores, because a forest fit reads them
many times.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions import cells
from estatelab.functions.split import TEST, TRAIN, is_train
from estatelab.operators import regression as reg
from estatelab.operators.encoding import apply_codes
from estatelab.operators.joins import evenly_spread, join_small, materialize
from estatelab.operators.relational import cast_numeric, union_all
from estatelab.plans.listings import (CATEGORIES, CODE_SUFFIX, CODED, CODES, FEATURES, LABEL,
                                      SINGLE_FEATURE, coded_listings, listing_codes,
                                      read_listings, with_side)
from estatelab.session import job_dir

MODEL_A, MODEL_B, BASELINE = "A", "B", "baseline"
FOREST = reg.ForestParams(num_trees=500, max_depth=5, max_bins=32, seed=17)
TUNE_TREES = (100, 250, 500)
TUNE_DEPTHS = (3, 5, 7)
TUNE_SEED = 18


def model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid coded listings with their side, materialized and spread over all cores."""
    listings = read_listings(spark, source_dir)
    coded = with_side(coded_listings(listings))
    return materialize(evenly_spread(coded.where(F.col("valid")).drop("valid"), listings.count()))


def _fit_save_load(train: DataFrame, features, path: str):
    model = reg.fit_forest(train, LABEL, features, FOREST)
    reg.save_model(model, path)
    return reg.load_model(path)


def _fit_summary(model, train: DataFrame) -> DataFrame:
    scored = reg.predict(model, train)
    return scored.agg(F.count(F.lit(1)).alias("train_rows"),
                      F.stddev_pop(LABEL).alias("train_stddev"),
                      F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("train_rmse"))


def fit_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, save and reload model A; report its size and training error."""
    rows = model_rows(spark, source_dir)
    train = rows.where(F.col("side") == TRAIN)
    model = _fit_save_load(train, FEATURES, os.path.join(job_dir(spark, source_dir, "models"), "forest_a"))
    summary = _fit_summary(model, train)
    return summary.select(F.lit(FOREST.num_trees).alias("num_trees"), F.lit(FOREST.max_depth).alias("max_depth"),
                          F.lit(len(FEATURES)).alias("num_features"), "train_rows", "train_stddev", "train_rmse")


def fit_single_feature_forest(spark: SparkSession, source_dir: str, feature: str = SINGLE_FEATURE) -> DataFrame:
    """Fit, save and reload model B on one feature; report its training error.

    The feature is bathrooms, or another one, such as ``select_top_features`` finds.
    """
    rows = model_rows(spark, source_dir)
    train = rows.where(F.col("side") == TRAIN)
    model = _fit_save_load(train, [feature], os.path.join(job_dir(spark, source_dir, "models"), "forest_b"))
    summary = _fit_summary(model, train)
    return summary.select(F.lit(feature).alias("feature"), F.lit(FOREST.num_trees).alias("num_trees"),
                          F.lit(FOREST.max_depth).alias("max_depth"), "train_rows", "train_stddev", "train_rmse")


def predict_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model A's predicted price for every valid test-side row (model saved, then loaded)."""
    rows = model_rows(spark, source_dir)
    model = _fit_save_load(rows.where(F.col("side") == TRAIN), FEATURES,
                           os.path.join(job_dir(spark, source_dir, "models"), "forest_a"))
    scored = reg.predict(model, rows.where(F.col("side") == TEST))
    return scored.select("listing_id", "ingested_at", LABEL, "prediction")


def _bedroom_baseline(rows: DataFrame) -> DataFrame:
    """Valid test rows with the mean valid training price of their bedroom count (else overall)."""
    train = rows.where(F.col("side") == TRAIN)
    overall = train.agg(F.avg(LABEL)).first()[0]
    per_bed = train.groupBy("bedrooms").agg(F.avg(LABEL).alias("__bed_mean"))
    test = rows.where(F.col("side") == TEST)
    j = join_small(test, per_bed, "bedrooms", "left")
    fallback = F.lit(overall).cast("double") if overall is not None else F.lit(None).cast("double")
    return j.withColumn("prediction", F.coalesce(F.col("__bed_mean"), fallback)).drop("__bed_mean")


def baseline_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residuals of the mean-price-per-bedroom-count predictor on valid test rows."""
    scored = reg.residuals(_bedroom_baseline(model_rows(spark, source_dir)), LABEL, "prediction")
    return scored.select("listing_id", "ingested_at", LABEL, "prediction", "difference", "squared_difference")


def baseline_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows and RMSE of the mean-price-per-bedroom-count predictor."""
    out = reg.rmse(_bedroom_baseline(model_rows(spark, source_dir)), LABEL, "prediction")
    return out.select("test_rows", F.when(F.col("test_rows") > 0, F.col("rmse")).alias("rmse"))


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of model A, model B and the mean-training-price baseline on the same rows."""
    rows = model_rows(spark, source_dir)
    train = rows.where(F.col("side") == TRAIN)
    test = rows.where(F.col("side") == TEST)
    models_dir = job_dir(spark, source_dir, "models")
    a = _fit_save_load(train, FEATURES, os.path.join(models_dir, "forest_a"))
    b = _fit_save_load(train, [SINGLE_FEATURE], os.path.join(models_dir, "forest_b"))
    mean_price = train.agg(F.avg(LABEL)).first()[0]
    keep = ["listing_id", "ingested_at", LABEL]
    scored = union_all(*[reg.predict(model, test).select(*keep, "prediction", F.lit(name).alias("model_name")) for name, model in ((MODEL_A, a), (MODEL_B, b))],
                       test.select(*keep, F.lit(mean_price).cast("double").alias("prediction"), F.lit(BASELINE).alias("model_name")))
    return reg.rmse(scored, LABEL, "prediction", ["model_name"]).select("model_name", "test_rows", "rmse")


def compare_price_learners(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test errors of a forest, boosted trees and least squares on the same listings, next to predicting the mean price.

    The trees take category codes as numbers; least squares gives each suburb, unit type and
    region an effect of its own.  Every model is saved below ``out_dir`` and read back.
    """
    out_dir = out_dir or job_dir(spark, source_dir, "price_learners")
    rows = model_rows(spark, source_dir)
    train, test = (rows.where(F.col("side") == side) for side in (TRAIN, TEST))
    known = train.agg(F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("mean")).first()
    mean_price = F.lit(known["mean"]).cast("double")
    columns = "learner string, train_rows bigint, test_rows bigint, rmse double, mae double, baseline_rmse double"
    if not known["rows"]:
        return spark.createDataFrame([], columns)
    learners = {
        "forest": lambda: reg.fit_forest(train, LABEL, FEATURES, FOREST),
        "boosted_trees": lambda: reg.fit_boosted_trees(train, LABEL, FEATURES, seed=FOREST.seed),
        "linear": lambda: reg.fit_linear(train, LABEL, FEATURES, CODES),
    }
    scored = []
    for name, fit in learners.items():
        path = os.path.join(out_dir, name)
        reg.save_model(fit(), path)
        scored.append(reg.predict(reg.load_model(path), test).select(F.lit(name).alias("learner"), LABEL, "prediction"))
    errors = reg.rmse(union_all(*scored), LABEL, "prediction", ["learner"])
    baseline = reg.rmse(test.withColumn("prediction", mean_price), LABEL, "prediction").select(F.col("rmse").alias("baseline_rmse"))
    return errors.join(F.broadcast(baseline)).select("learner", F.lit(known["rows"]).cast("bigint").alias("train_rows"), "test_rows", "rmse", "mae", "baseline_rmse")


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of model A's impurity reduction owed to each of its ten features."""
    rows = model_rows(spark, source_dir)
    model = _fit_save_load(rows.where(F.col("side") == TRAIN), FEATURES,
                           os.path.join(job_dir(spark, source_dir, "models"), "forest_a"))
    return spark.createDataFrame(reg.feature_importances(model), "feature string, importance double")


def tune_forest_params(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation RMSE of each (trees, depth) grid point; the lowest is chosen."""
    rows = model_rows(spark, source_dir).where(F.col("side") == TRAIN)
    inner = materialize(rows.withColumn("__fit", is_train("listing_id", TUNE_SEED, 0.8)))
    fit = materialize(inner.where(F.col("__fit")))
    val = materialize(inner.where(~F.col("__fit")))
    fit_rows, val_rows = fit.count(), val.count()
    results = []
    for trees in TUNE_TREES:
        for depth in TUNE_DEPTHS:
            params = reg.ForestParams(num_trees=trees, max_depth=depth, max_bins=32, seed=FOREST.seed)
            model = reg.fit_forest(fit, LABEL, FEATURES, params)
            err = reg.rmse(reg.predict(model, val), LABEL, "prediction").first()["rmse"]
            results.append((trees, depth, fit_rows, val_rows, err))
    best = min(results, key=lambda r: (float("inf") if r[4] is None else r[4], r[0], r[1]))
    data = [(t, d, f, v, e, (t, d) == (best[0], best[1])) for t, d, f, v, e in results]
    return spark.createDataFrame(
        data, "num_trees int, max_depth int, fit_rows bigint, val_rows bigint, val_rmse double, chosen boolean")


# ----------------------------------------------------------- repaired-table pipeline

def _usable(df: DataFrame, cols) -> F.Column:
    return ~cells.any_bad(df, cols)


def train_price_forests(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        repaired: DataFrame | None = None) -> DataFrame:
    """Split the repaired listings, fit models A and B, save them and the split tables.

    Rows whose label or model features are null, NaN or negative are left out
    of each model's fit.  Returns one row per model with its feature list and
    the number of rows it was fitted on.
    """
    from estatelab.plans.cleaning import repaired_listings
    out_dir = out_dir or job_dir(spark, source_dir, "price_forests")
    if repaired is None:
        repaired = repaired_listings(spark, source_dir)
    split = repaired.select("listing_id", *CODED).withColumn("side", F.when(is_train("listing_id"), TRAIN).otherwise(TEST))
    split.where(F.col("side") == TRAIN).write.mode("overwrite").parquet(os.path.join(out_dir, "train"))
    split.where(F.col("side") == TEST).write.mode("overwrite").parquet(os.path.join(out_dir, "test"))
    train = spark.read.parquet(os.path.join(out_dir, "train"))
    out = []
    for name, feats in ((MODEL_A, list(FEATURES)), (MODEL_B, [SINGLE_FEATURE])):
        rows = materialize(evenly_spread(train.where(_usable(train, [LABEL, *feats]))))
        model = reg.fit_forest(rows, LABEL, feats, FOREST)
        reg.save_model(model, os.path.join(out_dir, f"forest_{name.lower()}"))
        out.append((name, feats, FOREST.num_trees, FOREST.max_depth, rows.count()))
    return spark.createDataFrame(
        out, "model_name string, features array<string>, num_trees int, max_depth int, train_rows bigint")


def evaluate_price_forests(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload both saved forests, score the held-out rows and report RMSE against a mean baseline.

    Trains first when no saved models exist for these source tables.  Writes
    the scored test table with residuals per model.
    """
    out_dir = out_dir or job_dir(spark, source_dir, "price_forests")
    if not _exists(spark, os.path.join(out_dir, "forest_b", "metadata")):
        train_price_forests(spark, source_dir, out_dir)
    train = spark.read.parquet(os.path.join(out_dir, "train"))
    test = spark.read.parquet(os.path.join(out_dir, "test"))
    parts = []
    for name in (MODEL_A, MODEL_B):
        model = reg.load_model(os.path.join(out_dir, f"forest_{name.lower()}"))
        feats = reg.model_features(model)
        usable_test = test.where(_usable(test, [LABEL, *feats]))
        mean_price = train.where(_usable(train, [LABEL, *feats])).agg(F.avg(LABEL)).first()[0]
        scored = reg.residuals(reg.predict(model, usable_test), LABEL, "prediction")
        scored = scored.withColumn("model_name", F.lit(name)).withColumn("baseline", F.lit(mean_price).cast("double"))
        parts.append(scored.select("model_name", "listing_id", LABEL, "prediction", "baseline",
                                   "difference", "squared_difference"))
    scored_all = parts[0].unionByName(parts[1])
    scored_path = os.path.join(out_dir, "scored_test")
    scored_all.write.mode("overwrite").parquet(scored_path)
    scored_all = spark.read.parquet(scored_path)
    return scored_all.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg("squared_difference")).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("baseline"), 2))).alias("baseline_rmse"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def save_price_model(spark: SparkSession, source_dir: str, model_dir: str) -> str:
    """Fit model A on the listings and save it with the category codes that its features use."""
    listing_codes(read_listings(spark, source_dir)).write.mode("overwrite").parquet(os.path.join(model_dir, "category_codes"))
    train = model_rows(spark, source_dir).where(F.col("side") == TRAIN)
    reg.save_model(reg.fit_forest(train, LABEL, FEATURES, FOREST), os.path.join(model_dir, "forest_a"))
    return model_dir


def load_price_model(spark: SparkSession, model_dir: str):
    """Model A and its category codes, as ``save_price_model`` left them."""
    return reg.load_model(os.path.join(model_dir, "forest_a")), spark.read.parquet(os.path.join(model_dir, "category_codes"))


def score_new_listings(spark: SparkSession, source_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Predict prices of newly ingested export lines with the saved all-feature forest.

    ``model_dir`` holds a model from ``save_price_model``; nothing is fitted then.  Without
    it, the model comes from house_listings and is saved first.  A line whose features are
    missing, negative or have no code gets a null prediction.  Writes the scored listings.
    """
    from estatelab.plans.ingest import parsed_lines
    from estatelab.sources.exports import typed_listings
    out_dir = out_dir or job_dir(spark, source_dir, "score_new_listings")
    model, codes = load_price_model(spark, model_dir or save_price_model(spark, source_dir, out_dir))
    new = typed_listings(parsed_lines(spark, source_dir))
    coded = cast_numeric(apply_codes(new, codes, CATEGORIES, CODE_SUFFIX), FEATURES)
    ok = _usable(coded, list(FEATURES))
    scored = reg.predict(model, coded.where(ok)).select("file_name", "line_no", "prediction")
    rest = coded.where(~ok).select("file_name", "line_no", F.lit(None).cast("double").alias("prediction"))
    result = scored.unionByName(rest)
    path = os.path.join(out_dir, "scored")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_model_end_to_end(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw export lines to two fitted price forests and their test errors.

    Ingest the export lines (quarantining non-data lines), code the
    categories, repair bad cells from the most similar valid line, split by
    the keyed rule on the line's content, so that a line sent twice never is on both sides, fit models A and B on the training side,
    save them, reload them and score the test side.  Returns, per model, the
    rows fitted and scored, the test RMSE and the RMSE of predicting the
    mean training price.
    """
    from estatelab.operators.encoding import category_codes
    from estatelab.plans.cleaning import Repair, repaired_table
    from estatelab.plans.ingest import read_table
    from estatelab.plans.listings import CATEGORIES, coded_table
    from estatelab.sources import exports
    out_dir = out_dir or job_dir(spark, source_dir, "price_model_end_to_end")
    lines = read_table(spark, source_dir, "listing_csv_lines").select("line_id", "file_name", "line_no", "line")
    parsed = exports.parse_export_lines(lines)
    exports.quarantine(parsed).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    typed_path = os.path.join(out_dir, "listings")
    parsed.where(F.col("kind") == "data").select("line_id", *exports.TYPED_COLUMNS) \
          .write.mode("overwrite").parquet(typed_path)
    typed = spark.read.parquet(typed_path).withColumn("content", F.xxhash64(*exports.FIELDS))

    keys = ("line_id", "content")
    coded = materialize(evenly_spread(coded_table(typed, keys, category_codes(typed, CATEGORIES))))
    rep = Repair(coded=coded, donor_rows=coded.where(F.col("valid")), key_cols=keys)
    repaired = repaired_table(rep, keep=keys)
    split = repaired.withColumn("side", F.when(is_train("content"), TRAIN).otherwise(TEST))
    split_path = os.path.join(out_dir, "split")
    split.write.mode("overwrite").parquet(split_path)
    split = spark.read.parquet(split_path)
    train, test = split.where(F.col("side") == TRAIN), split.where(F.col("side") == TEST)

    results = []
    for name, feats in ((MODEL_A, list(FEATURES)), (MODEL_B, [SINGLE_FEATURE])):
        fit_rows = materialize(evenly_spread(train.where(_usable(train, [LABEL, *feats]))))
        path = os.path.join(out_dir, f"forest_{name.lower()}")
        reg.save_model(reg.fit_forest(fit_rows, LABEL, feats, FOREST), path)
        model = reg.load_model(path)
        scored_rows = test.where(_usable(test, [LABEL, *feats]))
        mean_price = fit_rows.agg(F.avg(LABEL)).first()[0]
        scored = reg.predict(model, scored_rows)
        err = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("rmse"),
            F.sqrt(F.avg(F.pow(F.col(LABEL) - F.lit(mean_price), 2))).alias("baseline_rmse")).first()
        results.append((name, fit_rows.count(), err["test_rows"], err["rmse"], err["baseline_rmse"]))
    return spark.createDataFrame(
        results, "model_name string, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double")
