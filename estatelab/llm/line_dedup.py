"""Removal of passages that repeat earlier text, found by windows of three lines.

Lines are hashed, every three consecutive lines form a window, and a window that
occurs more than once keeps its first occurrence, by document id and position.
The lines of all later occurrences are removed; overlapping windows merge.  Lines
of more than 16 words are wrapped first.  The words themselves decide where, so a
passage is wrapped alike wherever in a paragraph it stands.  Texts of fewer than
three wrapped lines are left alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm.words import Words, mix, row_sequence, row_sums, run_starts, slices, split_words, text_bytes
from estatelab.session import ship_package

WRAP = 16     # lines of more words are wrapped
SPREAD = 3    # a wrapped line has more words than this
LONGEST = 64  # and at most this many
WINDOW = 3
GROUP_BYTES = 64 << 20  # text per group of windows


def _wrapped(data: np.ndarray, words: Words) -> np.ndarray:
    """The words that begin a wrapped line.

    A long line is cut before each word whose hash with the word before it is
    lower than those of its neighbours up to SPREAD words away.
    """
    breaks = np.searchsorted(np.flatnonzero(data == 10), words.begins)
    first = np.concatenate([[True], breaks[1:] != breaks[:-1]])
    first[words.rows[:-1][words.counts() > 0]] = True
    lengths = np.diff(np.append(np.flatnonzero(first), len(first)))
    place, length = row_sequence(lengths), np.repeat(lengths, lengths)
    lowest = (length > WRAP) & (place > SPREAD) & (length - place > SPREAD)
    pairs = mix(words.hashes + np.uint64(3) * np.roll(words.hashes, 1))
    for k in range(1, SPREAD + 1):
        lower = pairs[k:] < pairs[:-k]
        lowest[k:] &= lower
        lowest[:-k] &= ~lower & (pairs[k:] != pairs[:-k])
    starts = np.flatnonzero(first | lowest)
    return np.flatnonzero(row_sequence(np.diff(np.append(starts, len(first)))) % LONGEST == 0)


def _lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all wrapped lines with words, offsets of the texts' lines, and a hash of each text's words."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets)
    if not len(words.hashes):
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64), np.zeros(len(column), np.uint64)
    cuts = _wrapped(data, words)
    place = row_sequence(np.diff(np.append(cuts, len(words.hashes)))).astype(np.uint64)
    lines = mix(np.add.reduceat(mix(words.hashes + place), cuts))
    # Order and repeats count: each line's hash is weighed with its position.
    rows = np.searchsorted(cuts, words.rows)
    place = row_sequence(np.diff(rows)).astype(np.uint64)
    return lines, rows, mix(row_sums(mix(lines + place), rows))


def _row_keys(batch: pa.RecordBatch, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key that only rows of one id and text share, and the id as a number to order by; a null id comes last."""
    ids = batch.column("id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False).astype(np.int64)
    return mix(mix(ids.view(np.uint64)) ^ texts).view(np.int64), ids


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text with lines to remove: its key and the numbers of these wrapped lines.

    A slice of texts sends each distinct window once, with its first place, to the group of the
    window's hash and learns whether that is the first place of all.  So a frequent window costs
    one entry for each slice.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per slice of texts: its distinct windows with their first places, dealt by hash, and one row with all places.

        The slice's own row has a part from `groups` on and passes the next step as it is.
        """
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(slices(batches, "text", 16 << 20)):
            lines, rows, texts = _lines(batch.column("text"))
            keys, ids = _row_keys(batch, texts)
            counts = np.maximum(np.diff(rows) - WINDOW + 1, 0)
            if not counts.sum():
                continue
            place = row_sequence(counts)
            row = np.repeat(np.arange(len(counts)), counts)
            at = rows[:-1][row] + place
            windows = mix(lines[at] + mix(lines[at + 1] + mix(lines[at + 2])))
            order = np.lexsort((place, keys[row], ids[row], windows))
            windows, row, place = windows[order], row[order].astype(np.int32), place[order].astype(np.int32)
            first = run_starts(windows)
            found = {"windows": windows[first], "ids": ids[row[first]], "keys": keys[row[first]], "place": place[first]}
            cuts, number = np.searchsorted(((found["windows"] >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32), np.arange(groups + 1, dtype=np.uint64)), (task << 32) + k
            out = [{"part": g, "slice": number, **{n: v[a:b].tobytes() for n, v in found.items()}} for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            out.append({"part": groups + (31 * task + k) % groups, "slice": number, "keys": keys.tobytes(), "row": row.tobytes(), "place": place.tobytes(),
                        "times": np.diff(np.append(first, len(windows))).astype(np.int32).tobytes()})
            yield pa.RecordBatch.from_pylist(out, schema=dealt)

    def read(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
        return [np.frombuffer(x.as_buffer(), kind) for x in column]

    def judge(table: pa.Table) -> pa.Table:
        """Tell each slice which of its windows have their very first place there."""
        own = table.select(["part", "slice", "keys", "row", "place", "times"])
        if table.column("part")[0].as_py() >= groups:
            return own.append_column("firsts", pa.nulls(table.num_rows, pa.binary()))
        windows = read(table.column("windows"), np.uint64)
        sizes = [len(w) for w in windows]
        windows = np.concatenate(windows)
        ids, keys, place = (np.concatenate(read(table.column(n), kind)) for n, kind in (("ids", np.int64), ("keys", np.int64), ("place", np.int32)))
        order = np.lexsort((place, keys, ids, windows))
        first = run_starts(windows[order])
        lead = np.empty(len(order), np.int64)
        lead[order] = np.repeat(order[first], np.diff(np.append(first, len(order))))
        # Copies of a row have the same key and so lose the same lines.
        firsts = np.split((keys == keys[lead]) & (place == place[lead]), np.cumsum(sizes)[:-1])
        nothing = pa.nulls(table.num_rows, pa.binary())
        return pa.Table.from_arrays([own.column("part"), own.column("slice"), *[nothing] * 4, pa.array([f.tobytes() for f in firsts], pa.binary())], schema=judged)

    def later(table: pa.Table) -> pa.Table:
        """By row key, all places of a slice's windows but their very first ones."""
        table = table.sort_by("part")
        own, told = table.slice(table.num_rows - 1), table.slice(0, table.num_rows - 1)
        keys, row, place, times = (read(own.column(n), kind)[0] for n, kind in (("keys", np.int64), ("row", np.int32), ("place", np.int32), ("times", np.int32)))
        keys, lead = keys[row], np.repeat(np.cumsum(times) - times, times)
        firsts = np.repeat(np.concatenate(read(told.column("firsts"), bool)), times)
        again = ~(firsts & (keys == keys[lead]) & (place == place[lead]))
        keys, place = keys[again], place[again]
        order = np.argsort(keys, kind="stable")
        keys, place = keys[order], place[order]
        first = run_starts(keys)
        return pa.Table.from_arrays([pa.array(keys[first]), pa.ListArray.from_arrays(pa.array(np.append(first, len(place)), pa.int32()), pa.array(place, pa.int32()))],
                                    names=["key", "windows"])

    binary = lambda *names: [(n, pa.binary()) for n in names]
    place_of = [("part", pa.int32()), ("slice", pa.int64())]
    dealt, judged = pa.schema(place_of + binary("windows", "ids", "keys", "row", "place", "times")), pa.schema(place_of + binary("keys", "row", "place", "times", "firsts"))
    kinds = lambda schema: ", ".join(f"{f.name} {'int' if f.name == 'part' else 'long' if f.name == 'slice' else 'binary'}" for f in schema)
    return (texts.mapInArrow(deal, kinds(dealt)).groupBy("part").applyInArrow(judge, kinds(judged))
            .groupBy("slice").applyInArrow(later, "key long, windows array<int>")
            .groupBy("key").agg(F.first("windows").alias("windows")))  # copies of a row in other slices lose the same


def _without(text: str, windows: np.ndarray) -> tuple[str, int]:
    """Remove the wrapped lines that windows starting at the given lines cover; count the words removed."""
    data, offsets = text_bytes(pa.array([text]))
    words = split_words(data, offsets)
    cuts = _wrapped(data, words)
    lines = np.zeros(len(cuts), bool)
    lines[(windows[:, None] + np.arange(WINDOW)).ravel()] = True
    gone = np.repeat(lines, np.diff(np.append(cuts, len(words.hashes))))
    kept, at = [], 0
    for line in text.encode().split(b"\n"):
        own = line.split()
        drop = gone[at:at + len(own)]
        at += len(own)
        if not drop.any():
            kept.append(line)
        elif not drop.all():
            kept.append(b" ".join(w for w, g in zip(own, drop) if not g))
    return b"\n".join(kept).decode(), int(gone.sum())


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of docs with later occurrences of repeated passages cut from the text, and words_removed.

    Other columns stay as they are, but for an earlier words_removed.  Null texts stay null.
    Rows that share both id and text lose the same lines.  A text can become empty.
    """
    ship_package(docs.sparkSession)

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.append_column("key", pa.array(_row_keys(batch, _lines(batch.column("text"))[2])[0]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, removed = batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int64)
            windows = batch.column("windows")
            for k in np.flatnonzero(windows.is_valid().to_numpy(zero_copy_only=False)):
                texts[k], removed[k] = _without(texts[k], np.array(windows[k].as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column("others"), pa.array(removed)], ["text", "others", "words_removed"])

    others = F.struct(*(F.col(c) for c in docs.columns if c != text_column), F.lit(0).alias("_"))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), others.alias("others"))
    kind = rows.schema["others"].dataType.simpleString()
    found = repeated_lines(docs, id_column, text_column).hint("shuffle_hash")
    cleaned = (rows.mapInArrow(with_keys, f"id long, text string, others {kind}, key long").join(found, "key", "left")
               .select("text", "others", "windows").mapInArrow(cut, f"text string, others {kind}, words_removed long"))
    return cleaned.select(*(F.col("text").alias(c) if c == text_column else F.col("others")[c].alias(c) for c in docs.columns if c != "words_removed"),
                          "words_removed")


def dedupe_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without passages that an earlier document, or an earlier place, already has."""
    return remove_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet")).select("doc_id", "text", "words_removed")
