"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node.  The tree shows which turns many
conversations share, and how much text is saved when each shared beginning is stored or
computed once.

Conversations become sequences of turn digests.  Equal sequences become one, and the
distinct ones are dealt into shards by range.  Each shard numbers its turns and keeps
them in ternary search trees: the next turns of a node form a binary tree, balanced
because the middle sequence is inserted first.  A pass over the nodes adds up members,
leaves and savings.  Nodes on the first and last sequence of a shard may continue in the
next shard; these few are merged at the end.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelab.operators.joins import join_small, materialize
from estatelab.session import ship_package

DIGEST = 32                # hexadecimal digits of a turn
SHARD_CHARS = 8 << 20      # digits of all sequences in a shard
IDS_TOGETHER = 100_000     # conversation ids joined in one piece
NODES = ("key string, parent_key string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, size long, ends_sha256 string")
SUMS = ("n_convs", "n_leaves", "saved_tokens")


class TurnTree:
    """Ternary search trees over turn numbers; each of their nodes stands for one sequence of first turns."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.next = [-1], [0], [0], [0]  # node 0: no turns; as a link, 0 means none
        self.parent, self.depth, self.size = [-1], [0], [0]
        self.members, self.first, self.ends = [0], [None], [None]

    def _child(self, node: int, turn: int, size: int) -> int:
        """The node for one more turn, made if it is missing."""
        links, at = self.next, node
        while (to := links[at]) and self.turn[to] != turn:
            links, at = (self.low if turn < self.turn[to] else self.high), to
        if not to:
            to = links[at] = len(self.turn)
            for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.next, 0), (self.parent, node), (self.depth, self.depth[node] + 1),
                                  (self.size, size), (self.members, 0), (self.first, None), (self.ends, None)):
                column.append(value)
        return to

    def insert(self, turns: list[int], sizes: list[int], members: int, first: int, ends: str) -> None:
        node = 0
        for turn, size in zip(turns, sizes):
            node = self._child(node, turn, size)
        self.members[node], self.first[node], self.ends[node] = members, first, ends

    def path(self, turns: list[int]) -> list[int]:
        nodes = [0]
        for turn in turns:
            nodes.append(self._child(nodes[-1], turn, 0))
        return nodes


def middle_first(count: int) -> Iterator[int]:
    """0 to count - 1, the middle of each stretch before its halves."""
    stretches = [(0, count)]
    while stretches:
        low, high = stretches.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(middle + 1, high), (low, middle)]


def _sequence_key(path: str, depth: int) -> str:
    return hashlib.sha256(path[:depth * DIGEST].encode()).hexdigest()


def shard_nodes(rows: list[dict]) -> list[tuple]:
    """The nodes of one shard's sorted, distinct sequences, as NODES has them.

    Shared nodes come first and have a key; what they add up leaves other shared nodes out.
    """
    cut = [[row["path"][at:at + DIGEST] for at in range(0, len(row["path"]), DIGEST)] for row in rows]
    number = {turn: k for k, turn in enumerate(sorted({turn for turns in cut for turn in turns}))}
    tree = TurnTree()
    for k in middle_first(len(rows)):
        tree.insert([number[turn] for turn in cut[k]], rows[k]["sizes"], rows[k]["members"], rows[k]["first"], rows[k]["ends"])
    shared = {}
    for k in (0, len(rows) - 1):
        for depth, node in enumerate(tree.path([number[turn] for turn in cut[k]])):
            shared[node] = _sequence_key(rows[k]["path"], depth)
    count = len(tree.turn)
    members, first = tree.members, tree.first
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node in range(count - 1, -1, -1):  # a node has a higher number than its parent
        if node not in shared:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * tree.size[node]
            parent = tree.parent[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            members[parent] += members[node]
            first[parent] = first[node] if first[parent] is None else min(first[parent], first[node])
    return [(shared.get(node), shared.get(tree.parent[node]), tree.depth[node], first[node],
             None if node in shared or tree.parent[node] in shared else first[tree.parent[node]],
             members[node], children[node], leaves[node], saved[node], tree.size[node], tree.ends[node]) for node in range(count)]


def merge_shared(parts: list[dict]) -> list[dict]:
    """Add up the shared nodes of all shards, deepest first, each into its parent."""
    nodes: dict[str, dict] = {}

    def add(to: dict, part: dict) -> None:
        for column in SUMS:
            to[column] += part[column]
        to["conv_id"] = min((c for c in (to["conv_id"], part["conv_id"]) if c is not None), default=None)

    for part in parts:
        if part["key"] in nodes:
            add(node := nodes[part["key"]], part)
            node["n_children"] += part["n_children"]
            node["ends_sha256"] = node["ends_sha256"] or part["ends_sha256"]
            node["size"] = max(node["size"], part["size"])
        else:
            nodes[part["key"]] = dict(part)
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if parent := nodes.get(node["parent_key"]):
            parent["n_children"] += 1
            add(parent, node)
    for node in nodes.values():
        node["parent_conv_id"] = nodes[node["parent_key"]]["conv_id"] if node["parent_key"] else None
    return list(nodes.values())


def turn_sequences(turns: DataFrame, conversations: DataFrame | None, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Distinct sequences of turn digests with the texts' sizes, the members that end there, the smallest and a digest of all."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_column, "role"), (text_column, "text")))
    rows = turns.select(F.col(id_column).cast("long").alias("conv"), F.col(turn_column).alias("turn"), role, text).where("conv is not null")
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    digest = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    entry = F.struct(F.row_number().over(order).alias("place"), digest.alias("digest"), F.octet_length("text").cast("long").alias("size"))
    found = rows.select("conv", entry.alias("entry")).groupBy("conv").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    found = found.select("conv", F.array_join("entries.digest", "").alias("path"), F.col("entries.size").alias("sizes"))
    if conversations is not None:
        silent = conversations.select(F.col(id_column).cast("long").alias("conv")).where("conv is not null").distinct().join(found.select("conv"), "conv", "left_anti")
        found = found.unionByName(silent.select("conv", F.lit("").alias("path"), F.array().cast("array<long>").alias("sizes")))
    # The ids of equal conversations are joined in pieces, so that many of them don't meet as single rows.
    piece = found.groupBy("path", F.floor(F.col("conv") / IDS_TOGETHER).alias("piece")).agg(
        F.first("sizes").alias("sizes"), F.min("conv").alias("first"), F.count(F.lit(1)).alias("members"), F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    return piece.groupBy("path").agg(
        F.first("sizes").alias("sizes"), F.min("first").alias("first"), F.sum("members").alias("members"),
        F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "ids"))), lambda p: p["ids"]), ","), 256).alias("ends"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    conv_id is the smallest conversation that starts so, parent_conv_id that of the sequence
    without its last turn (null at the root) and depth the number of turns.  n_convs counts the
    conversations, n_children the next turns and n_leaves the childless nodes at or below.
    saved_tokens adds up, at and below the node, the UTF-8 bytes of the last turn's text for all
    conversations but one.  ends_sha256 is a digest of the ids, ascending and joined by commas,
    of the conversations that end there.

    Turns are ordered by number, null first, then by role and text; null roles and texts are
    empty.  Rows without a conversation id are left out; repeated rows are turns of their own.
    `conversations` can name conversations without turns.  Without any conversation there are
    no nodes.  A conversation's turns meet in one task, as about 50 bytes each.
    """
    spark = turns.sparkSession
    ship_package(spark)
    sequences = materialize(turn_sequences(turns, conversations, id_column, turn_column, role_column, text_column))
    shards = max(1, math.ceil((sequences.agg(F.sum(F.length("path"))).first()[0] or 0) / SHARD_CHARS))
    schema = pa.schema([(n, pa.string() if kind == "string" else pa.int64()) for n, kind in (c.split() for c in NODES.split(", "))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        nodes = shard_nodes(rows) if rows else []
        for at in range(0, len(nodes), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*nodes[at:at + 50_000]), schema.types)], schema=schema)

    nodes = materialize(sequences.repartitionByRange(shards, "path").sortWithinPartitions("path").mapInArrow(build, NODES))
    merge = lambda parts: pa.Table.from_pylist(merge_shared(parts.select(schema.names).to_pylist()), schema)
    shared = materialize(nodes.where("key is not null").withColumn("all", F.lit(0)).groupBy("all").applyInArrow(merge, NODES))
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_conv_id"))
    own = join_small(nodes.where("key is null"), parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    none = hashlib.sha256().hexdigest()
    return own.select(*columns, "ends_sha256").unionAll(shared.select(*columns, "ends_sha256")).fillna({"ends_sha256": none})
