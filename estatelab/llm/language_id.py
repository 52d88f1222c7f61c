"""Language of a text from averaged subword embeddings and a linear softmax.

Every run of three and of four bytes of the lower-cased text, digits and ASCII
punctuation read as spaces, hashes to one of 32,768 embeddings.  The average over
the text goes through a softmax layer.  Both are trained by stochastic gradient
descent on a bounded sample.  A temperature and a rejection threshold are then
fitted on sampled texts that training left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelab.llm.words import LETTERS, slices, text_bytes
from estatelab.session import ship_package

BUCKETS = 1 << 15
DIMENSIONS = 16
SIZES = (3, 4)
SAMPLE_PER_LANGUAGE = 1000  # training texts of each language at most
EPOCHS = 4
RATE = 2.0
CALIBRATION_SHARE = 5       # one sampled text in five calibrates
LOST_SHARE = 0.001          # share of rightly classified texts that rejection may cost
UNKNOWN = "und"


def _subwords(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the subword that begins at each byte; BUCKETS where it would leave the text."""
    letters = np.frombuffer(data.tobytes().translate(LETTERS), np.uint8)
    run = np.full(len(letters), size, np.uint32)
    for k in range(size):
        run[:len(run) - k] = run[:len(run) - k] * np.uint32(0x01000193) ^ letters[k:]
    run = ((run * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32)
    for k in range(1, size):
        run[np.maximum(offsets[1:][offsets[1:] > offsets[:-1]] - k, offsets[:-1][offsets[1:] > offsets[:-1]])] = BUCKETS
    return run


def has_letters(column: pa.Array) -> np.ndarray:
    """Which texts hold a letter of any script."""
    data, offsets = text_bytes(column)
    low = data | np.uint8(0x20)
    before = np.concatenate([[0], np.cumsum((low >= 97) & (low <= 122))])
    found = before[offsets[1:]] > before[offsets[:-1]]
    for k in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[k] = any(map(str.isalpha, column[int(k)].as_py()))
    return found


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray    # what each bucket adds to each language's logit: its embedding through the softmax layer
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, column: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(column)
        total, count = np.zeros((len(column), len(self.languages))), np.zeros(len(column))
        filled = np.diff(offsets) > 0
        if filled.any():
            for size in SIZES:
                buckets = _subwords(data, offsets, size)
                count[filled] += np.add.reduceat(buckets < BUCKETS, offsets[:-1][filled], dtype=np.int64)
                for k in range(len(self.languages)):
                    total[filled, k] += np.add.reduceat(self.weights[k][buckets], offsets[:-1][filled], dtype=np.float64)
        return total / np.maximum(count, 1)[:, None] + self.bias

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language's number and its calibrated probability."""
        probabilities = _softmax(self.logits(column) / self.temperature)
        return probabilities.argmax(axis=1), probabilities.max(axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _train(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str]) -> LanguageModel:
    """rows: buckets, their shares of the text, and the language's number."""
    rng = np.random.Generator(np.random.PCG64(5))
    embeddings = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    training, held = [r for k, r in enumerate(rows) if k % CALIBRATION_SHARE], rows[::CALIBRATION_SHARE]
    steps, done = EPOCHS * len(training), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(training)):
            buckets, shares, language = training[k]
            rate = RATE * (1 - done / steps)
            average = shares @ embeddings[buckets]
            error = _softmax(average @ layer + bias)
            error[language] -= 1
            back = layer @ error
            layer -= rate * np.outer(average, error)
            bias -= 0.01 * rate * error
            embeddings[buckets] -= rate * shares[:, None] * back * 10
            done += 1
    weights = embeddings @ layer
    logits = np.array([shares @ weights[buckets] + bias for buckets, shares, _ in held])
    truth = np.array([language for *_, language in held])
    at = np.arange(len(truth))
    temperatures = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[at, truth] + 1e-12).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(loss))])
    found = _softmax(logits / temperature)
    right = found.max(axis=1)[found.argmax(axis=1) == truth]
    threshold = float(np.quantile(right, LOST_SHARE)) if len(right) else 0.0
    return LanguageModel(languages, np.vstack([weights, np.zeros(len(languages))]).T.astype(np.float32).copy(), bias, temperature, threshold)


def fit_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on up to `per_language` distinct texts of each language, chosen by a hash of the text.

    Only hashes are ranked, so no more than the chosen texts are sent anywhere.  Rows without text or language are left out.  Without any row the model knows no language
    and rejects everything.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            found = [_subwords(data, offsets, size) for size in SIZES]
            buckets, shares = [], []
            for a, b in zip(offsets[:-1], offsets[1:]):
                counts = np.bincount(np.concatenate([f[a:b] for f in found]), minlength=BUCKETS)[:BUCKETS]
                some = np.flatnonzero(counts)
                buckets.append(some.astype(np.int32).tobytes())
                shares.append((counts[some] / max(1, counts.sum())).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], ["lang", "buckets", "shares"])

    known = docs.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).where("text is not null and lang is not null")
    keyed = known.withColumn("key", F.xxhash64("text"))
    keys = keyed.select("lang", "key").distinct()
    # Of a language with very many texts, about twice as many hashes as needed are ranked.
    thinned = F.pmod("key", F.greatest(F.lit(1), F.floor(F.col("texts") / (2 * per_language)))) == 0
    keys = keys.join(F.broadcast(keys.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))), "lang").where(thinned)
    ranked = keys.select("lang", "key", F.row_number().over(Window.partitionBy("lang").orderBy("key")).alias("at"))
    chosen = keyed.join(F.broadcast(ranked.where(F.col("at") <= per_language).drop("at")), ["lang", "key"]).dropDuplicates(["lang", "key"])
    sample = sorted((r["lang"], bytes(r["buckets"]), bytes(r["shares"])) for r in
                    chosen.select("lang", "text").mapInArrow(count, "lang string, buckets binary, shares binary").toLocalIterator())
    languages = sorted({lang for lang, *_ in sample})
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS + 1), np.float32), np.zeros(0))
    rows = [(np.frombuffer(b, np.int32), np.frombuffer(s), languages.index(lang)) for lang, b, s in sample]
    return _train(rows, languages)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add lang_pred, lang_score (calibrated, 0 to 1) and rejected to the rows of docs.

    Null texts and texts without letters get `und`, score 0 and are rejected.  Other texts always
    get a language; they are rejected when its score is under the model's threshold.  Columns of
    these three names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("lang_pred", "lang_score", "rejected")
    rows = docs.select(F.col(text_column).alias("text"), F.struct("*").alias("row"))
    kind = rows.schema["row"].dataType.simpleString()

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text"):
            letters = has_letters(batch.column("text"))
            if model.languages:
                best, score = model.predict(batch.column("text"))
                names = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
                score = np.where(letters, score, 0.0)
            else:
                names, score, letters = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(names, pa.string()), pa.array(score), pa.array(~letters | (score < model.threshold))],
                                             ["row", *added])

    found = rows.mapInArrow(classify, f"row {kind}, lang_pred string, lang_score double, rejected boolean")
    return found.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in added), *added)


def predict_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Fit on documents outside `held_out` and predict the language of all."""
    held_out = F.coalesce(held_out, F.lit(False))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    found = identify(rows, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "rejected")


def identify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model of three quarters of them; the rest, keyed by id, is held out."""
    return predict_languages(spark.read.parquet(f"{source_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
