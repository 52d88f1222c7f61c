"""Hard negatives for contrastive training, mined with a secondary sort.

An anchor's positives are its most similar vectors of the same label.  The hard
negatives of a positive are vectors of other labels that are nearly as similar to the
anchor, yet not more so.

Scored pairs are dealt out by anchor and sorted by (anchor, falling score, id).  One pass
over the sorted pairs opens a window at each positive and gives it the negatives that
follow, so no task ever holds the pairs of an anchor.  Before the shuffle, every task
keeps only those of its pairs that can still be among the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelab.llm.words import row_sequence, run_starts
from estatelab.operators.joins import materialize
from estatelab.session import ship_package

ANCHOR_BLOCK = 32_768   # anchors broadcast at once
TILE = 256              # anchors scored in one product
ROWS = 4096             # with so many vectors
PAIRS = "number long, anchor_id long, score long, negative boolean, id long"


def labelled_vectors(vectors: DataFrame, is_anchor: Column, id_column: str, label_column: str, vector_column: str) -> DataFrame:
    """id, label, vector and whether it is an anchor, of vectors of finite numbers with a label and the commonest length."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths["n"] if lengths else -1))


def _whole(column: pa.Array, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, cut off where a product of two could lose digits."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    most = math.floor(math.sqrt(2 ** 53 / max(1, values.shape[1])))
    return np.clip(np.floor(values * scale), -most, most)


@dataclass
class Best:
    """The k best pairs of each group so far: highest score first, then smallest id."""
    k: int
    floors: np.ndarray  # least score that can still be among the best of its group

    def __post_init__(self) -> None:
        self.pairs = [np.empty(0, np.int64)] * 4  # group, score, id, place of the vector in its task

    def add(self, *pairs: np.ndarray) -> None:
        group, score, ids, place = (np.concatenate(x) for x in zip(self.pairs, pairs))
        order = np.lexsort((place, ids, -score, group))
        starts = run_starts(group[order])
        rank = row_sequence(np.diff(np.append(starts, len(order))))
        self.pairs = [x[order[rank < self.k]] for x in (group, score, ids, place)]
        last = order[rank == self.k - 1]
        self.floors[group[last]] = score[last]


def _scored(table: pa.Table, rows: DataFrame, k: int, scale: float, windows: np.ndarray | None = None, least_percent: int = 0) -> DataFrame:
    """Each task's best pairs of the anchors in `table`.

    Without `windows`: the k best of the anchor's label.  With them (positive scores per
    anchor, NaN: none): for each window the k best of other labels inside it.
    """
    anchors = {n: table.column(n).to_numpy() for n in ("number", "id", "label")}
    shared = rows.sparkSession.sparkContext.broadcast((anchors, _whole(table.column("vector").combine_chunks(), scale), windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, matrix, windows = shared.value
        width = 1 if windows is None else windows.shape[1]
        best, seen = Best(k, np.full(len(matrix) * width, -np.inf)), 0
        for whole in batches:
            for batch in (whole.slice(at, ROWS) for at in range(0, whole.num_rows, ROWS)):
                ids, labels, own = batch.column("id").to_numpy(), batch.column("label").to_numpy(), _whole(batch.column("vector"), scale)
                for at in range(0, len(matrix), TILE):
                    to = slice(at, at + TILE)
                    scores = matrix[to] @ own.T
                    alike = anchors["label"][to, None] == labels
                    for w in range(width):
                        fits = scores >= best.floors[w::width][to, None]
                        if windows is None:
                            fits &= alike & (anchors["id"][to, None] != ids)
                        else:
                            most = windows[to, w, None]
                            fits &= ~alike & (scores <= most) & (100 * scores >= least_percent * most)
                        a, v = np.nonzero(fits)
                        if len(a):
                            best.add((a + at) * width + w, scores[a, v].astype(np.int64), ids[v], v + seen)
                seen += len(ids)
        group, score, ids, place = best.pairs
        a = group // width
        # A negative in several windows of its anchor is sent once.
        once = np.unique(np.column_stack([a, place]), axis=0, return_index=True)[1]
        for part in (once[at:at + 100_000] for at in range(0, len(once), 100_000)):
            yield pa.RecordBatch.from_arrays([pa.array(anchors["number"][a[part]]), pa.array(anchors["id"][a[part]]), pa.array(score[part]),
                                              pa.array(np.full(len(part), windows is not None)), pa.array(ids[part])],
                                             ["number", "anchor_id", "score", "negative", "id"])

    found = materialize(rows.select("id", "label", "vector").mapInArrow(search, PAIRS))
    shared.destroy()
    return found


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """The first hard negatives of each of an anchor's first positives.

    A score is the inner product of floor(scale * vector).  Positives are the anchor's best
    vectors of its label; a negative of one has another label and between `least_percent`
    percent and all of the positive's score.  Higher scores come first, ties by smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows without id, label or vector, with a null or non-finite number, or with a vector of an
    uncommon length take no part.  Rows with the anchor's id are not its positives.  Repeated
    rows count as often as they occur, as anchors too.  Components beyond about 2^26 divided by
    the root of the vector's length, after scaling, count as that much.

    Work grows with anchors times vectors.  Anchors pass through the driver in blocks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = labelled_vectors(vectors, is_anchor, id_column, label_column, vector_column)
    anchors = materialize(rows.where("asks").withColumn("number", F.monotonically_increasing_id()))
    blocks = math.ceil(anchors.count() / ANCHOR_BLOCK)
    pairs = spark.createDataFrame([], PAIRS)
    first = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).orderBy("number").toArrow()
        if not table.num_rows:
            continue
        found = _scored(table, rows, positives, scale)
        found = materialize(found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives))
        known = found.select("number", "rank", "score").toArrow()
        windows = np.full((table.num_rows, positives), np.nan)
        place = np.searchsorted(table.column("number").to_numpy(), known.column("number").to_numpy())
        windows[place, known.column("rank").to_numpy() - 1] = known.column("score").to_numpy()
        pairs = pairs.unionAll(found.drop("rank")).unionAll(_scored(table, rows, negatives, scale, windows, least_percent))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each negative to the open windows that it fits; positives open theirs first."""
        anchor, opened = None, []
        for batch in batches:
            out = []
            for number, anchor_id, score, negative, vector_id in zip(*(c.to_pylist() for c in batch.columns)):
                if number != anchor:
                    anchor, opened = number, []
                if not negative:
                    opened.append([vector_id, score, 0])
                    continue
                for window in opened:
                    if window[2] < negatives and 100 * score >= least_percent * window[1]:
                        window[2] += 1
                        out.append((anchor_id, window[0], window[2], vector_id, window[1], score))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out) if out else [()] * 6, mined.types)], schema=mined)

    mined = pa.schema([(n, pa.int32() if n == "rank" else pa.int64()) for n in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")])
    # The DataFrame form of repartitionAndSortWithinPartitions.
    ordered = pairs.repartition("number").sortWithinPartitions("number", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(mine, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
