"""Exact phrase and proximity search with a positional inverted index.

The index consists of segments.  A segment is one row: some texts, the distinct
words they hold and, per word, the ascending positions at which it stands.  A
phrase is found inside a segment by taking the positions of its rarest word, less
the word's place in the phrase, and keeping those that the next rarest words
confirm in turn.  No list leaves its segment, so a word on every page costs no
shuffle.

Benchmark decontamination cuts test items into windows of words, searches every
window and adds up which words of a text the hits cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm.words import ALPHANUMERIC, column_words, order_of, row_sequence, run_starts, slices
from estatelab.operators.joins import materialize
from estatelab.session import ship_package

WINDOW = 13
SEGMENT_BYTES = 8 << 20
BLOCK_WORDS = 500_000     # words of test items searched, and broadcast, at once
TERM_BITS = 25            # leading bits of a word's hash that decide whether the index needs it

_SEGMENT = pa.schema([("segment", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("terms", pa.binary()),
                      ("starts", pa.binary()), ("positions", pa.binary())])


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", terms: np.ndarray | None = None) -> DataFrame:
    """Index all texts; with `terms`, a bitmap made by `sought_terms`, only the postings of these words are stored.

    The result is stored in the checkpoint folder and can be written and read as Parquet.
    Null and empty texts have no postings but stay in the index.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = None if terms is None else spark.sparkContext.broadcast(terms)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", SEGMENT_BYTES):
            words = column_words(batch.column("text"), ALPHANUMERIC)
            positions = np.arange(len(words.hashes), dtype=np.int32)
            hashes = words.hashes
            if wanted is not None:
                kept = wanted.value[hashes >> np.uint64(64 - TERM_BITS)]
                hashes, positions = hashes[kept], positions[kept]
            order = order_of(hashes)
            hashes = hashes[order]
            first = run_starts(hashes)
            yield pa.RecordBatch.from_pydict({
                "segment": [number], "ids": [batch.column("id").to_pylist()], "lengths": [words.counts().astype(np.int32).tobytes()],
                "terms": [hashes[first].tobytes()], "starts": [np.append(first, len(hashes)).astype(np.int32).tobytes()],
                "positions": [positions[order].tobytes()]}, schema=_SEGMENT)
            number += 1

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    index = materialize(texts.mapInArrow(segments, "segment long, ids array<long>, lengths binary, terms binary, starts binary, positions binary"))
    if wanted is not None:
        wanted.destroy()
    return index


@dataclass(frozen=True)
class Phrases:
    """Word sequences to search for, grouped by length, each with the items that hold it."""

    by_length: dict[int, tuple[np.ndarray, list[list[int]]]]

    @classmethod
    def windows(cls, items: list[tuple[int | None, str | None]], width: int) -> Phrases:
        """Every run of `width` words of each item; a shorter item is one phrase; one without words none."""
        words = column_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        found: dict[int, dict[bytes, list[int]]] = {}
        for (item, _), low, high in zip(items, words.rows[:-1], words.rows[1:]):
            own = min(width, high - low)
            for at in range(low, high - own + 1 if own else low):
                holders = found.setdefault(int(own), {}).setdefault(words.hashes[at:at + own].tobytes(), [])
                if item is not None and item not in holders[-1:]:
                    holders.append(item)
        return cls({n: (np.frombuffer(b"".join(p), np.uint64).reshape(-1, n), list(p.values())) for n, p in found.items()})


def _search(row: dict, phrases: Phrases, slop: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """Hits in a segment: the text, the first word and the word after the last, and the items."""
    terms, starts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["starts"], np.int32)
    positions = np.frombuffer(row["positions"], np.int32)
    ends = np.cumsum(np.frombuffer(row["lengths"], np.int32), dtype=np.int64)
    if not len(terms):
        return
    for width, (sought, items) in phrases.by_length.items():
        at = np.minimum(np.searchsorted(terms, sought), len(terms) - 1)
        sizes = np.where(terms[at] == sought, starts[at + 1] - starts[at], 0)
        for k in np.flatnonzero(sizes.min(axis=1) > 0):
            rarest_first = np.argsort(sizes[k], kind="stable")
            place = rarest_first[0]
            found = positions[starts[at[k, place]]:starts[at[k, place] + 1]].astype(np.int64) - place
            for place in rarest_first[1:]:
                own = positions[starts[at[k, place]]:starts[at[k, place] + 1]]
                near = np.searchsorted(own, found + place - slop)
                found = found[(near < len(own)) & (own[np.minimum(near, len(own) - 1)] <= found + place + slop)]
                if not len(found):
                    break
            text = np.searchsorted(ends, found, "right")
            inside = (found >= 0) & (text < len(ends))
            text, found = text[inside], found[inside]
            first = np.concatenate([[0], ends])[text]
            for t, p in zip(text[found + width <= ends[text]].tolist(), (found - first)[found + width <= ends[text]].tolist()):
                yield t, p, p + width, items[k]


def _merge(spans: list[tuple[int, int]]) -> list[dict]:
    merged: list[dict] = []
    for first, end in sorted(set(spans)):
        if merged and first <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"first": first, "end": end})
    return merged


def search(index: DataFrame, phrases: Phrases, slop: int = 0, only_hit: bool = False) -> DataFrame:
    """One row per text (or per text hit): segment and row in it, id, n_words, merged word spans hit, and the items found.

    With `slop` above 0 a phrase also matches where each word lies at most so many words
    from its place.  The phrases are broadcast while the search runs; its result is stored.
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    hit = pa.schema([("segment", pa.int64()), ("row", pa.int32()), ("id", pa.int64()), ("n_words", pa.int64()),
                     ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                spans: dict[int, list[tuple[int, int]]] = {}
                items: dict[int, set[int]] = {}
                for text, first, end, holders in _search(row, shared.value, slop):
                    spans.setdefault(text, []).append((first, end))
                    items.setdefault(text, set()).update(holders)
                lengths = np.frombuffer(row["lengths"], np.int32)
                rows = range(len(lengths))
                yield pa.RecordBatch.from_pydict({
                    "segment": np.full(len(lengths), row["segment"]), "row": np.arange(len(lengths), dtype=np.int32), "id": row["ids"],
                    "n_words": lengths.astype(np.int64), "spans": [_merge(spans.get(r, [])) for r in rows],
                    "items": [sorted(items.get(r, ())) for r in rows]}, schema=hit)

    found = index.mapInArrow(find, "segment long, row int, id long, n_words long, spans array<struct<first:int,end:int>>, items array<long>")
    found = materialize(found.where(F.size("spans") > 0) if only_hit else found)
    shared.destroy()
    return found


def _blocks(items: DataFrame, width: int) -> Iterator[Phrases]:
    """Windows of the items, read through the driver a bounded block at a time."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, text))
        size += len(text or "") // 5 + 1
        if size >= BLOCK_WORDS:
            yield Phrases.windows(block, width)
            block, size = [], 0
    if block:
        yield Phrases.windows(block, width)


def sought_terms(items: DataFrame, text_column: str = "text") -> np.ndarray:
    """Which leading bits the hashes of the items' words have.

    The bitmap has one size however many words there are; a word that shares its leading
    bits with one of them only costs its postings.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.unique(column_words(batch.column("text"), ALPHANUMERIC).hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found >> 6), pa.array(np.int64(1) << (found & 63))], ["place", "bits"])

    found = (items.select(F.col(text_column).alias("text")).mapInArrow(words, "place long, bits long")
             .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (TERM_BITS - 6), "<i8")
    bitmap[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = 0, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Per text: id, n_words, n_hit (words inside any hit of an item's window), items (ids found) and contaminated.

    A text is contaminated when hits cover a twentieth of its words or more.  Null and empty
    texts have no words.  Items without words match nothing, items without an id are searched
    but not listed, and repeated item ids are listed once.  Rows that share an id are judged
    one by one.  Without items nothing is hit.
    """
    ship_package(docs.sparkSession)
    items = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    index = build_index(docs, id_column, text_column, sought_terms(items))
    found = None
    for phrases in _blocks(items, width):
        hits = search(index, phrases, slop, only_hit=found is not None)
        found = hits if found is None else found.unionAll(hits)
    if found is None:
        found = search(index, Phrases({}), slop)
    found = found.groupBy("segment", "row").agg(F.first("id").alias(id_column), F.first("n_words").alias("n_words"),
                                                F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                                                F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    covered = F.expr("""aggregate(spans, struct(0L as upto, 0L as hit),
        (a, s) -> struct(greatest(a.upto, cast(s.end as bigint)) as upto, a.hit + greatest(0L, s.end - greatest(a.upto, cast(s.first as bigint))) as hit),
        a -> a.hit)""")
    return (found.select(id_column, "n_words", covered.alias("n_hit"), "items")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def find_contaminated(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far benchmark items occur in each document, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        "contaminated", "items")
