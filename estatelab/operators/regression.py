"""Price learners (forests, boosted trees, least squares), scoring and error metrics.

Models are ``PipelineModel``s that begin with a ``VectorAssembler``, so the
saved model carries its feature list and scoring needs only the raw columns.  Features must be plain numeric columns
(no ML attribute metadata), so a high-cardinality code never trips the
32-bin limit for categorical features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A fit holds a bootstrap count for each row and tree; larger forests are fitted in parts.
COUNTS_HELD = 300_000_000
LEAST_TREES = 25  # trees of a part, however many rows there are


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 500
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 17


def node_memory_mb(spark) -> int:
    """Memory for per-node split statistics: an eighth of executor memory, 256 to 1024 MB.

    More memory lets each pass over the data grow more tree nodes, so a
    500-tree forest needs fewer passes.  In local mode the executor is the
    driver JVM, whose heap is read directly.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        heap_mb = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() // (1024 * 1024)
    else:
        conf = sc.getConf().get("spark.executor.memory", "1g").lower()
        units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
        heap_mb = int(float(conf[:-1]) * units[conf[-1]]) if conf[-1] in units else int(conf) // (1024 * 1024)
    return int(min(1024, max(256, heap_mb // 8)))


def fit_forest(train: DataFrame, label: str, features, params: ForestParams = ForestParams(),
               prediction: str = "prediction") -> PipelineModel:
    """Fit a squared-error regression forest with bootstrap samples and a fixed seed.

    Each partition is one task of every pass, so the rows should lie on as many as there are cores.
    Trees don't depend on each other, so a forest over many rows is fitted in parts whose predictions
    are averaged: what Spark holds for a row then grows with the trees of one part, not of all.
    The node of a row in each tree is found anew in every pass; holding it would triple the space.
    """
    features = list(features)
    plain = _plain(train, label, features)
    parts = _tree_counts(params.num_trees, plain.count())
    names = [prediction] if len(parts) == 1 else [f"__part{i}" for i in range(len(parts))]
    assembler = VectorAssembler(inputCols=features, outputCol="__features", handleInvalid="error")
    forests = [RandomForestRegressor(
        featuresCol="__features", labelCol=label, predictionCol=name,
        numTrees=trees, maxDepth=params.max_depth, maxBins=params.max_bins,
        impurity="variance", bootstrap=True, subsamplingRate=1.0, featureSubsetStrategy="auto",
        seed=params.seed + i, maxMemoryInMB=node_memory_mb(train.sparkSession), cacheNodeIds=False)
        for i, (name, trees) in enumerate(zip(names, parts))]
    if len(parts) == 1:
        return Pipeline(stages=[assembler, *forests]).fit(plain)
    vectors = assembler.transform(plain)
    total = " + ".join(f"{trees} * {name}" for name, trees in zip(names, parts))
    average = SQLTransformer(statement=f"SELECT *, ({total}) / {params.num_trees} AS {prediction} FROM __THIS__")
    return PipelineModel([assembler, *[forest.fit(vectors) for forest in forests], average])


def _tree_counts(trees: int, rows: int) -> list[int]:
    """Trees of each part of a forest, as even as can be."""
    parts = -(-trees // max(LEAST_TREES, COUNTS_HELD // max(1, rows)))
    return [trees // parts + (i < trees % parts) for i in range(parts)]


def _plain(train: DataFrame, label: str, features: list[str]) -> DataFrame:
    return train.select(*[F.col(c).cast("double").alias(c) for c in [*features, label]])


def fit_boosted_trees(train: DataFrame, label: str, features, rounds: int = 60, max_depth: int = 5, max_bins: int = 32,
                      seed: int = 17) -> PipelineModel:
    """Fit trees one after another, each to the error that those before it leave."""
    features = list(features)
    trees = GBTRegressor(featuresCol="__features", labelCol=label, maxIter=rounds, stepSize=0.1, maxDepth=max_depth, maxBins=max_bins, seed=seed,
                         maxMemoryInMB=node_memory_mb(train.sparkSession), cacheNodeIds=False)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="__features"), trees]).fit(_plain(train, label, features))


def fit_linear(train: DataFrame, label: str, features, categories=()) -> PipelineModel:
    """Fit least squares with an intercept; each code of ``categories`` has an effect of its own.

    A code that no training row has adds nothing to a prediction.
    """
    features, categories = list(features), list(categories)
    numbers, effects = [c for c in features if c not in categories], [f"__{c}_is" for c in categories]
    stages = [VectorAssembler(inputCols=[*numbers, *effects], outputCol="__features"),
              LinearRegression(featuresCol="__features", labelCol=label)]
    if categories:
        stages.insert(0, OneHotEncoder(inputCols=categories, outputCols=effects, handleInvalid="keep"))
    return Pipeline(stages=stages).fit(_plain(train, label, features))


def assemble_vector(df: DataFrame, cols, out: str = "features") -> DataFrame:
    """Pack numeric columns into an ML vector column (replacing ``out``); null becomes NaN."""
    plain = df.drop(out) if out in df.columns else df
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(plain)


def train_test_split(df: DataFrame, key: str, seed: int = 17, train_fraction: float = 0.8):
    """(train, test): a keyed split that keeps every row of one key on one side.

    The side is a hash of the key and the seed, so it does not change with
    partitioning, row order or re-execution, unlike ``randomSplit``.
    """
    from estatelab.functions.split import is_train
    flag = is_train(key, seed, train_fraction)
    return df.where(flag), df.where(~flag)


def save_model(model: PipelineModel, path: str) -> str:
    """Persist a model, replacing an earlier save at the same path."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_features(model: PipelineModel) -> list[str]:
    """The columns that a forest or boosted trees take, in order."""
    return list(model.stages[0].getInputCols())


def predict(model: PipelineModel, df: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Score rows whose features are all present; the assembled vector is dropped."""
    scored = model.transform(df)
    scored = scored.drop(*[c for c in scored.columns if c not in df.columns and c.startswith("__")])
    forest_pred = scored.columns[-1]  # the last stage adds it
    if forest_pred != prediction:
        scored = scored.withColumnRenamed(forest_pred, prediction)
    return scored


def residuals(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Add difference (label - prediction) and its square."""
    diff = F.col(label).cast("double") - F.col(prediction).cast("double")
    return df.withColumns({"difference": diff, "squared_difference": diff * diff})


def rmse(df: DataFrame, label: str, prediction: str, group_cols=()) -> DataFrame:
    """Rows scored, root mean squared error and mean absolute error, per group when given."""
    diff = F.col(label).cast("double") - F.col(prediction).cast("double")
    aggs = [F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg(F.abs(diff)).alias("mae")]
    return df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance): each feature's share of the forest's impurity reduction."""
    forests = [stage for stage in model.stages if hasattr(stage, "featureImportances")]
    trees = sum(forest.getNumTrees for forest in forests)
    values = sum(forest.featureImportances.toArray() * (forest.getNumTrees / trees) for forest in forests)
    return list(zip(model_features(model), [float(v) for v in values]))
