"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Corpus counts of words and word pairs are quantised on a log scale.  An n-gram
whose count reaches level q goes into the filter as q entries (n-gram, 1) to
(n-gram, q); probing level after level until one is missing gives the count
back.  A text's probability mixes, run of words by run of words, a single-word
model with a word-pair model, both smoothed from the probed counts, so a passage
known from the corpus scores high and new prose falls back to its words.

`word_statistics` counts every word exactly, `build_filter` makes the filter and
`score_texts` scores.  Every text counts in full; null text is empty.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm.words import column_words, distinct, mix, order_of, row_sequence, row_sums, run_starts, slices
from estatelab.operators.joins import materialize
from estatelab.session import output_root, ship_package

TEXT_END, TEXT_START = np.uint64(0x1B873593CC9E2D51), np.uint64(0x85EBCA6BC2B2AE35)
ALPHA = 0.1           # added to each word's count
PAIR_WEIGHT = 0.5     # pseudo-count of the single-word model below the pair model
PAIR_PRIOR = 0.2      # prior share of runs that follow the pair model
RUN = 16              # words of a run
LEVEL_BASE = 1.5
HASHES = 6
BITS = HASHES / math.log(2)
GROUP_BYTES = 32 << 20  # text per group of counted n-grams
KEY_BYTES = 5           # of an n-gram's hash tell it from the others of its range
MAX_FILTER_BYTES = 512 << 20  # of the filter are broadcast at once


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words followed by its end, and the rows' offsets."""
    words = column_words(batch.column("text"))
    rows = words.rows + np.arange(len(words.rows))
    out = np.full(rows[-1], TEXT_END)
    at = np.ones(rows[-1], bool)
    at[rows[1:] - 1] = False
    out[at] = words.hashes
    return out, rows


def _row_keys(batch: pa.RecordBatch, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Equal for rows of one id with the same bag of words, whose statistics are equal too."""
    ids = batch.column("id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return mix(mix(ids) ^ row_sums(tokens, rows)).view(np.int64)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Deal hashes into ranges of equal width."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each range begins and ends in sorted hashes."""
    return np.searchsorted(_part(keys, parts), np.arange(parts + 1, dtype=np.uint64))


def _short(keys: np.ndarray) -> np.ndarray:
    """The lowest KEY_BYTES of each hash, packed."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])


def _long(packed: pa.Scalar) -> np.ndarray:
    """Packed hashes as numbers."""
    short = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, KEY_BYTES)
    return np.pad(short, ((0, 0), (0, 8 - KEY_BYTES))).view("<u8").ravel()


def _prepared(docs: DataFrame, id_column: str, text_column: str, held_out: Column) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))


def _groups(texts: DataFrame) -> int:
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(size / GROUP_BYTES))


@dataclass(frozen=True)
class WordStatistics:
    """Training tokens and distinct words, and per row key what the exact counts say."""

    tokens: int
    words: int
    rows: DataFrame


def _deal_words(texts: DataFrame, groups: int) -> DataFrame:
    """Per slice of texts: its distinct words with their training counts, dealt by hash, and one row of its own.

    The slice's own row has a part from `groups` on.  It says how often each distinct word, in
    order, occurs in the slice and in which rows.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(slices(batches, "text")):
            tokens, rows = _tokens(batch)
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            keys = _row_keys(batch, tokens, rows)
            order = order_of(tokens)
            row = np.repeat(np.arange(batch.num_rows, dtype=np.uint16 if batch.num_rows < 1 << 16 else np.uint32), np.diff(rows))[order]
            tokens = tokens[order]
            first = run_starts(tokens)
            words, lengths = tokens[first], np.diff(np.append(first, len(tokens))).astype(np.int32)
            trained = np.add.reduceat((~held)[row].astype(np.int64), first).astype(np.int32)
            cuts, number = _cuts(words, groups), (task << 32) + k
            out = [(g, number, words[a:b].tobytes(), trained[a:b].tobytes(), b"", b"", b"") for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            out.append((groups + (31 * task + k) % groups, number, b"", b"", lengths.tobytes(), row.tobytes(), keys.tobytes()))
            yield pa.RecordBatch.from_pydict(dict(zip(dealt.names, map(list, zip(*out)))), schema=dealt)

    dealt = pa.schema([("part", pa.int32()), ("slice", pa.int64()), *((n, pa.binary()) for n in ("words", "trained", "lengths", "row", "keys"))])
    return texts.mapInArrow(deal, "part int, slice long, words binary, trained binary, lengths binary, row binary, keys binary")


def word_statistics(texts: DataFrame, groups: int) -> WordStatistics:
    """Exact word counts over the training texts, looked up for every text.

    A slice of texts sends each distinct word once, with its count, to the group of the word's
    hash and gets the whole count back.  Which rows hold the word stays with the slice, so
    neither a frequent word nor the vocabulary fills a group.
    """

    def count(table: pa.Table) -> pa.Table:
        own = [table.column(c) for c in ("part", "slice", "lengths", "row", "keys")]
        nothing = [0] * table.num_rows
        if own[0][0].as_py() >= groups:
            return pa.Table.from_arrays([*own, table.column("words"), pa.array(nothing, pa.int64()), pa.array(nothing, pa.int64())], schema=counted)
        words = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("words")]
        everywhere = np.concatenate(words)
        order = order_of(everywhere)
        first = run_starts(everywhere[order])
        trained = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("trained")])
        totals = np.add.reduceat(trained[order].astype(np.int64), first)
        total_of = np.empty(len(order), np.int64)
        total_of[order] = np.repeat(totals, np.diff(np.append(first, len(order))))
        found = [part.tobytes() for part in np.split(total_of, np.cumsum([len(w) for w in words])[:-1])]
        # What the group adds to all training tokens and distinct words goes with its first slice.
        return pa.Table.from_arrays([*own, pa.array(found, pa.binary()), pa.array([int(totals.sum()), *nothing[1:]], pa.int64()),
                                     pa.array([int((totals > 0).sum()), *nothing[1:]], pa.int64())], schema=counted)

    def add_up(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("part").to_numpy())
        own = int(order[-1])
        totals = np.concatenate([np.frombuffer(table.column("totals")[int(k)].as_buffer(), np.int64) for k in order[:-1]])
        keys = np.frombuffer(table.column("keys")[own].as_buffer(), np.int64)
        row = np.frombuffer(table.column("row")[own].as_buffer(), np.uint16 if len(keys) < 1 << 16 else np.uint32)
        lengths = np.frombuffer(table.column("lengths")[own].as_buffer(), np.int32)
        known, logs = np.repeat(totals > 0, lengths), np.repeat(np.log10(totals + ALPHA), lengths)
        total = {"key": [None], "tokens": [sum(table.column("tokens").to_pylist())], "known": [sum(table.column("words").to_pylist())], "logs": [0.0]}
        rows = {"key": keys, "tokens": np.bincount(row, minlength=len(keys)), "known": np.bincount(row, known, len(keys)).astype(np.int64),
                "logs": np.bincount(row, logs, len(keys))}
        return pa.concat_tables([pa.Table.from_pydict(part, schema=summed) for part in (total, rows)])

    binary = [(name, pa.binary()) for name in ("lengths", "row", "keys", "totals")]
    counted = pa.schema([("part", pa.int32()), ("slice", pa.int64()), *binary, ("tokens", pa.int64()), ("words", pa.int64())])
    summed = pa.schema([("key", pa.int64()), ("tokens", pa.int64()), ("known", pa.int64()), ("logs", pa.float64())])
    rows = (_deal_words(texts, groups).groupBy("part")
            .applyInArrow(count, "part int, slice long, lengths binary, row binary, keys binary, totals binary, tokens long, words long")
            .groupBy("slice").applyInArrow(add_up, "key long, tokens long, known long, logs double")
            .groupBy("key").agg(*(F.sum(c).alias(c) for c in ("tokens", "known", "logs"))))
    rows = materialize(rows)
    total = rows.where("key is null").first()
    return WordStatistics(total["tokens"] if total else 0, total["known"] if total else 0, rows.where("key is not null"))


@dataclass(frozen=True)
class CountFilter:
    """Bloom filters of quantised counts, one stretch of bits for each hash range."""

    bits: np.ndarray      # packed, least significant bit first
    offsets: np.ndarray   # first bit of each range
    sizes: np.ndarray     # bits of each range; 0 where another filter holds it

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Probe each n-gram level by level until an entry is missing; 0 outside the filter's ranges."""
        out = np.zeros(len(keys), np.uint8)
        part = _part(keys, len(self.sizes))
        left = np.flatnonzero(self.sizes[part] > 0)
        keys, start, size = keys[left], self.offsets[part[left]], self.sizes[part[left]]
        level = 0
        while len(left):
            level += 1
            entry = _entry(keys, level)
            for i in range(HASHES):
                bit = start + (_probe(entry, i) % size)
                there = (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                left, keys, start, size, entry = left[there], keys[there], start[there], size[there], entry[there]
            out[left] = level
        return out


@dataclass(frozen=True)
class StoredFilter:
    """The bits of every hash range in a table, and the mean count of each level; level 0 is 0."""

    ranges: DataFrame
    sizes: np.ndarray     # bytes of each range
    counts: np.ndarray

    def parts(self, max_bytes: int) -> list[tuple[int, int]]:
        """Neighbouring ranges, first and end, of up to `max_bytes` together or one range."""
        cuts = [0]
        while cuts[-1] < len(self.sizes):
            cuts.append(cuts[-1] + max(1, int(np.searchsorted(np.cumsum(self.sizes[cuts[-1]:]), max_bytes, "right"))))
        return list(zip(cuts, cuts[1:]))

    def read(self, first: int, end: int) -> CountFilter:
        own = np.zeros(len(self.sizes), np.int64)
        own[first:end] = self.sizes[first:end]
        offsets = np.cumsum(own) - own
        bits = np.zeros(int(own.sum()), np.uint8)
        for r in self.ranges.where(F.col("part").between(first, end - 1)).select("part", "bits").toLocalIterator():
            bits[offsets[r["part"]]:offsets[r["part"]] + own[r["part"]]] = np.frombuffer(r["bits"], np.uint8)
        return CountFilter(bits, 8 * offsets.astype(np.uint64), 8 * own.astype(np.uint64))


def _entry(keys: np.ndarray, level: int) -> np.ndarray:
    return mix((keys & np.uint64((1 << 8 * KEY_BYTES) - 1)) + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1))


def _probe(entries: np.ndarray, i: int) -> np.ndarray:
    return (entries + np.uint64(i) * ((entries >> np.uint64(17)) | np.uint64(1))) >> np.uint64(8)


def _ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token, the token before it (or the start of the text), and the rows' offsets."""
    tokens, rows = _tokens(batch)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[rows[:-1]] = TEXT_START
    return tokens, before, rows


def _pair(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xC2B2AE3D27D4EB4F) + tokens)


def build_filter(texts: DataFrame, groups: int) -> StoredFilter:
    """Count the training texts' words and word pairs and store the counts in a Bloom filter.

    Counts are merged by hash range, and each range is written by the task that merged it.
    Every entry gets the same number of bits, so the filter grows with the n-grams.  Within a
    range, n-grams are told apart by 40 bits of their hash, which errs far less often than the filter.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            tokens, before, rows = _ngrams(batch)
            starts = np.full(len(rows) - 1, TEXT_START)
            keys, counts = distinct(np.concatenate([tokens, starts, _pair(before, tokens)]))
            cuts = _cuts(keys, groups)
            out = [(g, _short(keys[a:b]).tobytes(), counts[a:b].astype(np.int32).tobytes())
                   for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pydict(dict(zip(("part", "keys", "counts"), map(list, zip(*out)))), schema=dealt)

    def store(table: pa.Table) -> pa.Table:
        keys = np.concatenate([_long(x) for x in table.column("keys")])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("counts")]).astype(np.int64)
        keys, counts = distinct(keys, counts)
        levels = 1 + np.floor(np.log(counts) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)
        size = max(64, int(levels.sum() * BITS) // 64 * 64)
        there = np.zeros(size, bool)
        per_level = np.bincount(levels), np.bincount(levels, counts)
        for level in range(1, int(levels.max()) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            entry = _entry(keys, level)
            for i in range(HASHES):
                there[_probe(entry, i) % np.uint64(size)] = True
        return pa.Table.from_pydict({"part": [table.column("part")[0].as_py()], "bits": [np.packbits(there, bitorder="little").tobytes()],
                                     "grams": [per_level[0].tolist()], "total": [per_level[1].tolist()]}, schema=stored)

    dealt = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    stored = pa.schema([("part", pa.int32()), ("bits", pa.binary()), ("grams", pa.list_(pa.int64())), ("total", pa.list_(pa.float64()))])
    ranges = materialize(texts.where(~F.col("held_out")).mapInArrow(deal, "part int, keys binary, counts binary").groupBy("part")
                         .applyInArrow(store, "part int, bits binary, grams array<long>, total array<double>"))
    sizes, grams, total = np.zeros(groups, np.int64), np.zeros(256), np.zeros(256)
    for r in ranges.select("part", F.octet_length("bits").alias("size"), "grams", "total").toLocalIterator():
        sizes[r["part"]] = r["size"]
        grams[:len(r["grams"])] += r["grams"]
        total[:len(r["total"])] += r["total"]
    # A level that only false hits reach counts as its least count.
    counts = np.where(grams > 0, total / np.maximum(grams, 1), LEVEL_BASE ** (np.arange(256) - 1.0))
    counts[0] = 0
    return StoredFilter(ranges, sizes, counts)


def _levels(batch: pa.RecordBatch, counts: CountFilter) -> tuple[np.ndarray, np.ndarray]:
    """Two levels for each token, its own and that of the pair it ends, and the rows' offsets."""
    tokens, before, rows = _ngrams(batch)

    def look_up(keys: np.ndarray) -> np.ndarray:
        order = order_of(keys)
        first = run_starts(keys[order])
        out = np.empty(len(keys), np.uint8)
        out[order] = np.repeat(counts.levels(keys[order][first]), np.diff(np.append(first, len(keys))))
        return out

    return np.column_stack([look_up(tokens), look_up(_pair(before, tokens))]), rows


def _ordered_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Equal only for rows with the same words in the same order."""
    tokens, rows = _tokens(batch)
    return mix(row_sums(mix(tokens + row_sequence(np.diff(rows)).astype(np.uint64)), rows)).view(np.int64)


def _log_probabilities(own: np.ndarray, pairs: np.ndarray, start: float, rows: np.ndarray, tokens_seen: int, words_seen: int) -> np.ndarray:
    """Log10 probability of each text from the counts of its words, of its pairs and of text starts."""
    history = np.empty_like(own)
    history[1:] = own[:-1]
    history[rows[:-1]] = start
    single = (own + ALPHA) / (tokens_seen + ALPHA * (words_seen + 1))
    pair = (np.minimum(pairs, history) + PAIR_WEIGHT * single) / (history + PAIR_WEIGHT)
    lengths = np.diff(rows)
    runs = -(-lengths // RUN)
    first = np.flatnonzero(row_sequence(lengths) % RUN == 0)
    one = np.add.reduceat(np.log(single), first) + math.log(1 - PAIR_PRIOR)
    two = np.add.reduceat(np.log(pair), first) + math.log(PAIR_PRIOR)
    return row_sums(np.logaddexp(one, two), np.concatenate([[0], np.cumsum(runs)])) / math.log(10)


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Score every text with a model of those where `held_out` is false or null.

    Returns per row: the id, held_out, n_tokens (words plus one end), n_known (tokens that
    training texts hold), train_tokens, base_score (log10 probability from exact single-word
    counts) and score (log10 probability of the text).  An empty or null text is one end token.
    Rows that share an id are scored one by one.  An empty table gives no rows.

    The filter takes about 9 bits for each entry and is broadcast.  One of more than
    `max_filter_bytes` is sent in parts, one after another.  Each part adds a table of the levels
    that it finds, and these meet the texts once, at the end.  The scores do not depend on the
    number of parts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = _prepared(docs, id_column, text_column, held_out)
    groups = _groups(texts)
    statistics = word_statistics(texts, groups)
    return _scored(spark, texts, statistics, build_filter(texts, groups), max_filter_bytes).withColumnRenamed("id", id_column)


def _scored(spark: SparkSession, texts: DataFrame, statistics: WordStatistics, stored: StoredFilter, max_filter_bytes: int) -> DataFrame:
    tokens_seen, words_seen, count_of = statistics.tokens, statistics.words, stored.counts
    start, shared = 0, None
    parts = stored.parts(max_filter_bytes)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            levels, rows = _levels(batch, shared.value)
            ends = pa.py_buffer((2 * rows).astype(np.int32).tobytes())
            found = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, ends, pa.py_buffer(levels.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(_ordered_keys(batch)), found], ["words", "levels"])

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.append_column("words", pa.array(_ordered_keys(batch)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            if shared is not None:
                levels, rows = _levels(batch, shared.value)
            else:
                rows = _tokens(batch)[1]
                levels = np.concatenate([sum(np.frombuffer(part, np.uint8) for part in found) for found in batch.column("levels").to_pylist()]).reshape(-1, 2)
            own, pairs = count_of[levels].T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(_row_keys(batch, _tokens(batch)[0], rows)), pa.array(np.diff(rows)),
                 pa.array(_log_probabilities(own, pairs, count_of[start], rows, tokens_seen, words_seen))], ["id", "held_out", "key", "n_tokens", "score"])

    folder = os.path.join(output_root(spark), f"levels-{uuid.uuid4().hex}")
    for first, end in parts:
        part = stored.read(first, end)
        start += int(part.levels(np.array([TEXT_START]))[0])
        shared = spark.sparkContext.broadcast(part)
        del part
        if len(parts) > 1:
            texts.mapInArrow(probe, "words long, levels binary").write.parquet(f"{folder}/{first}")
            shared.destroy()
            shared = None
    if len(parts) > 1:
        # Equal texts find the same, and no two parts find the same n-gram.
        found = spark.read.parquet(*[f"{folder}/{first}" for first, _ in parts]).groupBy("words").agg(F.collect_set("levels").alias("levels"))
        texts = texts.mapInArrow(with_key, "id long, text string, held_out boolean, words long").join(found, "words")
    scored = texts.mapInArrow(score, "id long, held_out boolean, key long, n_tokens long, score double")
    # A key of several equal rows holds their sums.
    copies = F.col("tokens") / F.col("n_tokens")
    return scored.join(statistics.rows, "key").select(
        "id", "held_out", "n_tokens", (F.col("known") / copies).cast("long").alias("n_known"), F.lit(tokens_seen).cast("long").alias("train_tokens"),
        (F.col("logs") / copies - F.col("n_tokens") * math.log10(tokens_seen + ALPHA * (words_seen + 1))).alias("base_score"), "score")


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them; a tenth, keyed by id, is held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
