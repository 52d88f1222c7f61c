"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; two texts are linked when theirs differ in few bits.  A
vantage-point tree fitted on a sample of fingerprints splits Hamming space into
shards: each node holds a vantage point and a radius.  If two fingerprints differ in
at most r bits, some point lies within r/2 bits, rounded up, of both.  So a
fingerprint goes to every shard that the ball of this radius around it touches, and
every linked pair meets in at least one shard.  Inside a shard the tree goes on, and
only leaves compare all their members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm.components import connected, join_sets
from estatelab.llm.words import slices
from estatelab.operators.joins import materialize
from estatelab.session import ship_package

SHINGLE = 3
MAX_BITS = 2
SEED = 42
SHARD = 30_000          # distinct fingerprints wanted in a shard
MAX_DEPTH = 14          # of the tree that splits shards; deeper splits happen inside them
SAMPLE_PER_SHARD = 64   # fingerprints the tree is fitted on, for each shard
LEAF = 400


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The bits set in over half the hashes of all word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    counts, total = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, total, 1 << 16):
        spans = zip(begins[at:min(at + (1 << 16), total)].tolist(), ends[at + width - 1:at + width - 1 + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << k for k in np.flatnonzero(2 * counts > total).tolist())


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and fingerprint (as a signed long) of every text."""
    ship_package(docs.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.fromiter((fingerprint(t, shingle) for t in batch.column("text").to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(digest, "id long, fingerprint long")


def _distance(points: np.ndarray, other: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ other)


def fit_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a full binary tree; node k has children 2k + 1 and 2k + 2.

    Near the vantage point, up to the median distance, is left.
    """
    points, radii = np.zeros((1 << depth) - 1, np.uint64), np.full((1 << depth) - 1, 32, np.int64)
    members = {0: sample}
    for node in range(len(points)):
        own = members.pop(node)
        if len(own):
            points[node] = own[len(own) // 2]
            distance = _distance(own, points[node])
            radii[node] = int(np.median(distance))
            near = distance <= radii[node]
            members[2 * node + 1], members[2 * node + 2] = own[near], own[~near]
        else:
            members[2 * node + 1] = members[2 * node + 2] = own
    return points, radii


def shards(prints: np.ndarray, points: np.ndarray, radii: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint's index with every leaf that the ball of radius `reach` around it touches."""
    index, node = np.arange(len(prints)), np.zeros(len(prints), np.int64)
    while len(node) and node[0] < len(points):
        distance = np.bitwise_count(prints[index] ^ points[node]).astype(np.int64)
        near, far = distance - reach <= radii[node], distance + reach > radii[node]
        index, node = np.concatenate([index[near], index[far]]), np.concatenate([2 * node[near] + 1, 2 * node[far] + 2])
    return index, node - len(points)


def link_within(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of some distinct fingerprints, the first one of its linked group."""
    labels = np.arange(len(prints))
    reach = -(-max_bits // 2)
    stack = [np.arange(len(prints))]
    while stack:
        own = stack.pop()
        if len(own) < 2:
            continue
        if len(own) > LEAF:
            distance = _distance(prints[own], prints[own[len(own) // 2]]).astype(np.int64)
            radius = int(np.median(distance))
            near, far = own[distance - reach <= radius], own[distance + reach > radius]
            if max(len(near), len(far)) < 0.9 * len(own):
                stack += [near, far]
                continue
        found = np.arange(len(own))
        for at in range(0, len(own), LEAF):  # a dense group that no radius splits is compared in blocks
            a, b = np.nonzero(np.bitwise_count(prints[own[at:at + LEAF], None] ^ prints[own[at:]]) <= max_bits)
            if len(a) > min(LEAF, len(own) - at):
                found = join_sets(found, a + at, b + at)
        moved = found != np.arange(len(own))
        if moved.any():
            labels = join_sets(labels, own[moved], own[found[moved]])
    return labels


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, shingle: int = SHINGLE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text: id, fingerprint (16 hex digits) and component_id, the smallest id reachable over links.

    Texts without words have fingerprint 0, which links like any other.  A row without an id
    belongs to a component but never names it, unless no member has an id.  Repeated ids stay.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, shingle, id_column, text_column))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    distinct = materialize(distinct)
    count = distinct.count()
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, count / SHARD)))))
    wanted = SAMPLE_PER_SHARD << depth
    # A hash decides which fingerprints are in the sample, so that it doesn't change from run to run.
    picked = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, count // wanted))) == 0).limit(2 * wanted).select("fingerprint")
    sample = np.sort(picked.toArrow().column(0).to_numpy()).view(np.uint64)
    tree = spark.sparkContext.broadcast(fit_tree(np.random.Generator(np.random.PCG64(3)).permutation(sample), depth))
    reach = -(-max_bits // 2)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            index, shard = shards(own, *tree.value, reach)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(own[index].view(np.int64))], ["shard", "fingerprint"])

    def link(table: pa.Table) -> pa.Table:
        own = np.sort(table.column("fingerprint").to_numpy())
        labels = link_within(own.view(np.uint64), max_bits)
        linked = np.flatnonzero(labels != np.arange(len(own)))
        return pa.Table.from_arrays([pa.array(own[linked]), pa.array(own[labels[linked]])], names=["a", "b"])

    edges = (distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
             .groupBy("shard").applyInArrow(link, "a long, b long"))
    roots = connected(edges)
    groups = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = groups.join(groups.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents whose fingerprints differ in two bits or fewer."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
