"""Toxicity of texts by two Kneser-Ney models over the letters of words.

One model counts toxic texts, the other ordinary texts.  Each predicts a letter from up
to five before it in the same word, discounts its counts and backs off to a model of
both classes together.  So an expression that is rare in either class, or only one of a
family of words, is judged by what it shares with known ones.  A passage of eight bytes
compares its two log-likelihoods, divided by its length.  A text is judged by its most
toxic passage next to its other passages and the whole, since texts of one language can
all lean to one side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm.words import LETTERS, run_starts, slices, text_bytes
from estatelab.session import ship_package

ORDER = 6                # bytes of a run: five of context and the one predicted
DISCOUNT = 0.75          # of the shared counts
CLASS_DISCOUNT = 2       # of a class's own counts
PASSAGE = 8              # bytes
UPPER_SHARE = 0.02       # of a text's passages lie above the one that stands for the others
SAMPLE_PER_LABEL = 4000  # labelled texts of each label at most
CALIBRATION_SHARE = 5    # one sampled text in five calibrates
TABLE = 22               # bits of the hash table of runs


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts and their offsets; a space comes before each text."""
    data, offsets = text_bytes(column)
    spaced = np.full(len(data) + len(column), 32, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(1, len(column) + 1), np.diff(offsets))] = np.frombuffer(data.tobytes().translate(LETTERS), np.uint8)
    return spaced, offsets + np.arange(len(offsets))


def _runs(letters: np.ndarray) -> np.ndarray:
    """Each byte, lowest, and those before it back to the space before its word, as one number."""
    run, inside = letters.astype(np.uint64), np.ones(len(letters), bool)
    for k in range(1, ORDER):
        if k > 1:
            inside[k - 1:] &= letters[:len(letters) - k + 1] != 32
        run[k:] |= np.where(inside[k:], letters[:-k], 0).astype(np.uint64) << np.uint64(8 * k)
    return run


def _slot(runs: np.ndarray, bits: int = TABLE) -> np.ndarray:
    return (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def _passages(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: the mean of its highest passage, of one that few passages exceed, and of the whole text."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    ends = np.minimum(np.arange(PASSAGE, len(values) + PASSAGE), np.repeat(offsets[1:], np.diff(offsets)))
    means = (sums[ends] - sums[:-1]) / PASSAGE
    exceeded = (np.diff(offsets) * UPPER_SHARE).astype(np.int64)
    upper = [-np.partition(-means[a:b], k)[k] for a, b, k in zip(offsets[:-1], offsets[1:], exceeded)]
    return np.column_stack([np.maximum.reduceat(means, offsets[:-1]), upper, (sums[offsets[1:]] - sums[offsets[:-1]]) / np.diff(offsets)])


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios: of runs seen in training, and of contexts before an unseen byte.

    Where a run is unseen both models use the shared backoff probability, which cancels out.
    """

    runs: np.ndarray
    contexts: np.ndarray
    slopes: np.ndarray
    bias: float = 0.0

    def ratios(self, column: pa.Array) -> np.ndarray:
        """Toxic less ordinary log-likelihood, normalised by length, of each text's passages and whole."""
        letters, offsets = _letters(column)
        runs = _runs(letters)
        found = self.runs[_slot(runs)]
        unseen = np.flatnonzero(np.isnan(found))
        found[unseen] = self.contexts[_slot(runs[unseen] >> np.uint64(8))]
        return _passages(found, offsets)

    def predict(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.ratios(column) @ self.slopes + self.bias, -500, 500)))


def _estimate(runs: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> ToxicityModel:
    """Kneser-Ney ratios from sorted distinct runs and their counts in either class."""
    # The lowest counts say in how many different places a byte follows the four bytes before it.
    tails = runs & np.uint64((1 << 8 * (ORDER - 1)) - 1)
    tail, inverse, places = np.unique(tails, return_inverse=True, return_counts=True)
    start = run_starts(tail >> np.uint64(8))
    sizes = np.diff(np.append(start, len(tail)))
    total = np.repeat(np.add.reduceat(places, start), sizes)
    lowest = (np.maximum(places - DISCOUNT, 0) / total + DISCOUNT * np.repeat(sizes, sizes) / total / 256)[inverse]
    context = run_starts(runs >> np.uint64(8))
    lengths = np.diff(np.append(context, len(runs)))
    both = toxic + ordinary
    total = np.repeat(np.add.reduceat(both, context), lengths)
    shared = np.maximum(both - DISCOUNT, 0) / total + DISCOUNT * np.repeat(lengths, lengths) / total * lowest
    logs, backoffs = [], []
    for counts in (toxic, ordinary):
        seen = np.add.reduceat(counts, context)
        backoff = np.where(seen > 0, np.add.reduceat(np.minimum(counts, CLASS_DISCOUNT), context) / np.maximum(seen, 1), 1.0)
        own = np.maximum(counts - CLASS_DISCOUNT, 0) / np.repeat(np.maximum(seen, 1), lengths)
        logs.append(np.log(own + np.repeat(backoff, lengths) * shared))
        backoffs.append(np.log(backoff))
    table, contexts = np.full(1 << TABLE, np.nan, np.float32), np.zeros(1 << TABLE, np.float32)
    order = np.argsort(toxic + ordinary, kind="stable")  # of runs that share a slot the commonest stays
    table[_slot(runs[order])] = (logs[0] - logs[1])[order]
    contexts[_slot(runs[context] >> np.uint64(8))] = backoffs[0] - backoffs[1]
    return ToxicityModel(table, contexts, np.zeros(3))


def _calibrate(ratios: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression of the label on the ratios by Newton's method, lightly regularised."""
    middle, scale = ratios.mean(axis=0), ratios.std(axis=0) + 1e-9
    x = np.column_stack([(ratios - middle) / scale, np.ones(len(ratios))])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(beta))
        beta += np.linalg.solve(curve, x.T @ (weights * (toxic - p)) - 1e-2 * beta)
    slopes = beta[:-1] / scale
    return slopes, float(beta[-1] - middle @ slopes)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on up to `per_label` labelled texts of each label, chosen by a hash of their id.

    docs has doc_id and text, labels has doc_id and toxic (0 or 1).  Rows without a text or a
    label are left out.  With only one label in the sample every text scores that label's share.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    key = F.xxhash64("doc_id")
    chosen = known.where("toxic = 0").orderBy(key).limit(per_label).unionAll(known.where("toxic = 1").orderBy(key).limit(per_label))
    chosen = chosen.withColumn("calibrates", F.pmod(F.xxhash64(F.col("doc_id") + 1), F.lit(CALIBRATION_SHARE)) == 0)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            letters, offsets = _letters(batch.column("text"))
            toxic = np.repeat(batch.column("toxic").to_numpy(), np.diff(offsets))
            runs, where = np.unique(_runs(letters), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(np.bincount(where, toxic == 1, len(runs)).astype(np.int64)),
                                              pa.array(np.bincount(where, toxic == 0, len(runs)).astype(np.int64))], ["run", "toxic", "ordinary"])

    counts = (sample.where("not calibrates").select("text", "toxic").mapInArrow(count, "run long, toxic long, ordinary long")
              .groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow())
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if not counts.num_rows or share in (0, 1):
        level = math.log((share + 1e-6) / (1 - share + 1e-6))
        return ToxicityModel(np.zeros(1 << TABLE, np.float32), np.zeros(1 << TABLE, np.float32), np.zeros(3), level)
    runs, toxic, ordinary = (counts.column(c).to_numpy() for c in ("run", "toxic", "ordinary"))
    order = np.argsort(runs)
    model = _estimate(runs[order].view(np.uint64), toxic[order], ordinary[order])
    held = score_texts(sample.where("calibrates"), model, raw=True).select("toxic", "score").toArrow()
    if not held.num_rows:
        return model
    ratios, truth = np.array(held.column("score").to_pylist()), held.column("toxic").to_numpy()
    # The sample holds more toxic texts than the corpus; weights restore their share.
    weights = np.where(truth == 1, share / max(1, (truth == 1).sum()), (1 - share) / max(1, (truth == 0).sum())) * len(truth)
    return ToxicityModel(model.runs, model.contexts, *_calibrate(ratios, truth, weights))


def score_texts(docs: DataFrame, model: ToxicityModel, text_column: str = "text", raw: bool = False) -> DataFrame:
    """Add score, the probability that a text is toxic, to the rows of docs, replacing a column of that name.

    With `raw` the score is the list of its log-likelihood ratios.  Null
    and empty texts show next to none.  The model, of fixed size, is broadcast.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = F.struct(*(F.col(c) for c in docs.columns if c != "score"))
    rows = docs.select(F.col(text_column).alias("text"), others.alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = list(shared.value.ratios(batch.column("text"))) if raw else shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(values)], ["row", "score"])

    found = rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score {'array<double>' if raw else 'double'}")
    return found.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "score"), "score")


def predict_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Fit on labels of documents outside `held_out` and score all documents."""
    held_out = F.coalesce(held_out, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by labels of four fifths of them; the rest, keyed by id, is held out."""
    return predict_toxicity(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"),
                            F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
