"""Cosine similarity scoring and the nearest-donor search.

``nearest_donor`` is a top-1 similarity join: for every query vector it finds
the donor with the highest cosine.  Each query may leave some dimensions out
(its bad cells), and the donor's length is taken over the same dimensions.

Plan
----
1. Donors that are equal in every value become one.  Their directions are halved
   again and again where a sample of them spreads most, into at most ``GROUPS``
   groups; each group keeps the box around its members.  Neighbouring groups
   form bundles; a task searches one bundle.
2. Every query is searched in the bundle of the group whose centre is most
   similar to it (approximate search: of the few such groups).  This gives its
   score to beat.
3. It is then searched in every other bundle with a group whose box can still
   hold a donor that reaches that score, so no better or tied donor is missed.
   Boxes around neighbouring boxes rule out most groups at once.

A task halves its donors again and again, down to small leaves, and scores a query
only in leaves where a donor may reach its score.  This happens in single precision;
only the few donors that may then be best are compared exactly.  The approximate search stops after step 2, except
for queries without a result.  Scores are compared after rounding; ties go to
the donor that sorts first by the ordering columns, then by its values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.functions.vectors import cosine_to_constant
from estatelab.operators.joins import fits_broadcast, materialize
from estatelab.session import ship_package

CHUNK_CELLS = 250_000     # scores held at once: few enough for a core's cache
GROUPS = 2048             # at most so many groups of donors
GROUP_SAMPLE = 8          # donors of the sample for each group
FAN = 8                   # neighbouring boxes that a larger box holds
GROUP_DONORS = 100_000    # larger groups are split
BUNDLE_DONORS = 10_000, 100_000  # least and most donors that one task searches, about
TILE_QUERIES = 400_000    # queries that one task searches there
LEAF_CELLS = 50_000       # fewer scores than this are not worth cutting a bundle
LEAF_DONORS = 32          # at most so many donors in a leaf of a bundle
RARE = 500                # sets of usable dimensions with fewer queries than a donor in so many get no leaves of their own
WALK_QUERIES = 10_000     # queries that are searched together
BLOCK_PAIRS = 64          # pairs of a query and a likely donor that are compared exactly at once, about
SLACK = 1e-7              # covers rounding of scores and of angles
ROUNDING = 5e-6           # the same in single precision


def cosine_to_query(df: DataFrame, cols, query, out: str = "score") -> DataFrame:
    """Add the cosine of each row's ``cols`` with a constant query vector."""
    if len(cols) != len(query):
        raise ValueError("query vector and column list differ in length")
    return df.withColumn(out, cosine_to_constant([F.col(c) for c in cols], list(query)))


def _matrix(table: pa.Table | pa.RecordBatch, prefix: str, n: int) -> np.ndarray:
    """Columns prefix0, prefix1, ... as a matrix; null becomes NaN."""
    return np.column_stack([table.column(f"{prefix}{i}").to_numpy(zero_copy_only=False) for i in range(n)]).astype(float)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class DonorGroups:
    """Centres of groups of donors, and how far from them members lie at most."""
    centres: np.ndarray
    radii: np.ndarray

    def cosines(self, queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query's cosine with every centre, and whether a member may reach the query's floor.

        NaN marks dimensions that a query leaves out; a query without length reaches nothing.
        """
        usable = ~np.isnan(queries)
        filled = np.where(usable, queries, 0.0)
        lengths = np.linalg.norm(filled, axis=1, keepdims=True)
        products = filled / np.where(lengths > 0, lengths, 1.0) @ self.centres.T
        squares = usable.astype(float) @ (self.centres ** 2).T
        # cos(a + b) = cos a cos b - sin a sin b, times the centre's length; a: floor, b: spread of the group.
        inside = squares - self.radii ** 2
        floors = floors[:, None]
        least = floors * np.sqrt(np.maximum(inside, 0.0)) - np.sqrt(1 - np.minimum(floors ** 2, 1.0)) * self.radii
        may = (products >= least - SLACK) | (inside <= SLACK) | (floors <= 0)
        return products / np.sqrt(np.maximum(squares, 1e-12)), may & (lengths > 0)


@dataclass(frozen=True)
class DonorBoxes:
    """Boxes around the directions of each group of donors; neighbours in space are neighbours in order."""
    low: np.ndarray
    high: np.ndarray

    @cached_property
    def levels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The boxes, then boxes around ``FAN`` neighbours each, and so on up."""
        boxes = [(self.low, self.high)]
        while len(boxes[-1][0]) > FAN:
            low, high = boxes[-1]
            starts = np.arange(0, len(low), FAN)
            boxes.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))
        return boxes

    def reaching(self, queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a group that may have a donor whose cosine reaches the query's floor.

        Donors that reach it lie in a cone around the query ``q`` (of length one).  At distance ``t`` along it, such a
        donor is within ``t * reach`` of ``t * q`` in each usable dimension.  Every side of a box so bounds ``t``; a
        box without any ``t`` left has no such donor.  A query without length reaches nothing.
        """
        usable = ~np.isnan(queries)
        points = np.where(usable, queries, 0.0)
        lengths = np.linalg.norm(points, axis=1)
        points /= np.where(lengths > 0, lengths, 1.0)[:, None]
        least = np.clip(floors - SLACK, 1e-6, 1.0)
        reach = np.where(usable, (np.sqrt(1 - least ** 2) / least)[:, None], 1e30)
        under, over = points - reach, points + reach
        under, over = (1 / np.where(side == 0, 1e-30, side) for side in (under, over))
        row, group = np.flatnonzero(lengths > 0), None
        for low, high in reversed(self.levels):
            below = np.arange(len(low) if group is None else FAN)
            group = ((0 if group is None else group[:, None] * FAN) + np.broadcast_to(below, (len(row), len(below)))).ravel()
            row = np.repeat(row, len(below))
            row, group = row[group < len(low)], group[group < len(low)]
            kept = [np.empty(0, int)]
            for some in _portions(np.arange(len(row)), WALK_QUERIES):
                a, b = under[row[some]], over[row[some]]
                x, y = high[group[some]] * a, low[group[some]] * b
                most = np.minimum(np.where(a > 0, x, np.inf), np.where(b < 0, y, np.inf)).min(axis=1)
                start = np.maximum(np.where(a < 0, x, 0.0), np.where(b > 0, y, 0.0)).max(axis=1)
                kept.append(some[(np.minimum(most, 1.0) >= start - SLACK) | (floors[row[some]] <= SLACK)])
            kept = np.concatenate(kept)
            row, group = row[kept], group[kept]
        return row, group


def best_donors(queries: np.ndarray, donors: np.ndarray, decimals: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's best donor (-1: none) and its cosine; the first of tied donors wins."""
    scale = float(10 ** decimals)
    best, scores = np.full(len(queries), -1), np.full(len(queries), np.nan)
    usable = ~np.isnan(queries)
    filled = np.where(usable, queries, 0.0)
    lengths = np.sqrt((filled * filled).sum(axis=1))
    own, squares = np.flatnonzero(lengths > 0), (donors * donors).T
    step = max(1, CHUNK_CELLS // max(1, len(donors)))
    for at in range(0, len(own) if len(donors) else 0, step):
        rows = own[at:at + step]
        donor_lengths = np.sqrt(usable[rows].astype(float) @ squares)  # over each query's usable dimensions
        with np.errstate(invalid="ignore", divide="ignore"):
            cosines = filled[rows] @ donors.T / donor_lengths / lengths[rows, None]
        cosines[donor_lengths == 0] = -np.inf
        # Only candidates within a few rounding steps of the best are rounded.
        row, donor = np.nonzero((cosines >= cosines.max(axis=1, keepdims=True) - 4 / scale) & (donor_lengths > 0))
        close = np.clip(cosines[row, donor], -1.0, 1.0)
        order = np.lexsort((donor, -np.floor(close * scale + 0.5), row))
        first = order[np.unique(row[order], return_index=True)[1]]
        best[rows[row[first]]], scores[rows[row[first]]] = donor[first], close[first]
    return best, scores


def _leaves(units: np.ndarray) -> np.ndarray:
    """Row numbers of near vectors, a row for each leaf; sets are halved where they spread most.

    Leaves 2i and 2i + 1 come from one set, and so on up.  Some rows occur twice, so that all leaves are equally large.
    """
    depth = max(0, math.ceil(math.log2(max(1, len(units)) / LEAF_DONORS)))
    rows = np.resize(np.arange(len(units)), (1, -(-len(units) // 2 ** depth) * 2 ** depth))
    for _ in range(depth):
        widest = np.ptp(units[rows], axis=1).argmax(axis=1)
        half = rows.shape[1] // 2
        rows = np.take_along_axis(rows, np.argpartition(units[rows, widest[:, None]], half, axis=1), axis=1).reshape(-1, half)
    return np.sort(rows, axis=1)


class _Leaves:
    """Donors in leaves of near ones, as queries with the same usable dimensions see them.

    Directions are held in single precision, which tells the few donors that may be best.
    """

    def __init__(self, units: np.ndarray, rows: np.ndarray, usable: np.ndarray):
        """``units``: directions of the donors over all dimensions, leaf by leaf; ``rows``: the donors' row numbers."""
        lengths = np.sqrt(np.square(units) @ usable.astype(float))
        if not lengths.all():  # donors without length in these dimensions have no score
            units, rows, lengths = (values[lengths > 0] for values in (units, rows, lengths))
            leaves = _leaves(units * usable / lengths[:, None])
            units, rows, lengths = (values[leaves] for values in (units, rows, lengths))
        self.rows, self.units = rows, np.multiply(units, usable / lengths[:, :, None], dtype=np.float32, casting="same_kind")
        members = np.ascontiguousarray(self.units.swapaxes(0, 1))
        self.low, self.high, centres = members.min(axis=0), members.max(axis=0), members.mean(axis=0)
        self.centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        # With angle r from a centre to its farthest donor and angle a of a floor, a donor may reach the floor only if the
        # query's cosine with the centre is at least cos(a + r) = cos a cos r - sin a sin r.  One product tells this.
        inner = np.matmul(self.units, self.centres[:, :, None]).min(axis=(1, 2)).astype(float) - ROUNDING
        self.limits = np.column_stack([self.centres, inner, np.sqrt(np.maximum(1 - inner ** 2, 0.0))]).astype(np.float32)
        self.limits[inner < 0] = np.eye(1, self.limits.shape[1], self.limits.shape[1] - 1)  # wide leaves are always searched

    def _cosines(self, leaves: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Each point's cosines with the donors of its leaf."""
        return np.matmul(self.units[leaves], points[:, :, None])[:, :, 0]

    def search(self, points: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query (row of ``points``, of length one; NaN: not usable) and a donor that may be its best and reach its floor."""
        floors, size, points = floors.copy(), len(points), np.nan_to_num(points).astype(np.float32)
        asked = np.vstack([points.T, np.zeros((2, size), np.float32)])
        for new in _portions(np.flatnonzero(floors <= 0), CHUNK_CELLS // len(self.rows)):  # the nearest leaf gives them a floor
            floors[new] = self._cosines((points[new] @ self.centres.T).argmax(axis=1), points[new]).max(axis=1)
        found, step = [(np.empty(0, int), np.empty(0, int), np.empty(0))], max(1, CHUNK_CELLS // size)
        for at in range(0, len(self.rows), step):
            least = floors - ROUNDING
            asked[-2], asked[-1] = -least, np.sqrt(np.maximum(1 - least ** 2, 0.0))
            asked[:, least < 0] = np.eye(len(asked))[:, -1:]
            for near in _portions(np.flatnonzero(self.limits[at:at + step] @ asked >= -ROUNDING), WALK_QUERIES):
                leaf, row = np.divmod(near, size)
                leaf += at
                # The nearest point of the box around a leaf; on vectors of length one, the squared distance is 2 - 2 * cosine.
                away = points[row]
                away -= np.clip(away, self.low[leaf], self.high[leaf])
                near = np.flatnonzero(np.einsum("ij,ij->i", away, away) <= 2 - 2 * least[row] + ROUNDING)
                leaf, row = leaf[near], row[near]
                top = self._cosines(leaf, points[row]).max(axis=1)
                np.maximum.at(floors, row, top)
                near = np.flatnonzero(top >= floors[row] - ROUNDING)
                found.append((row[near], leaf[near], top[near]))
        row, leaf, top = map(np.concatenate, zip(*found))
        pairs = [(np.empty(0, int), np.empty(0, int))]
        for some in _portions(np.flatnonzero(top >= floors[row] - ROUNDING), WALK_QUERIES):
            pair, place = np.nonzero(self._cosines(leaf[some], points[row[some]]) >= floors[row[some], None] - ROUNDING)
            pairs.append((row[some[pair]], self.rows[leaf[some[pair]], place]))
        return tuple(map(np.concatenate, zip(*pairs)))


class _MixedLeaves:
    """Donors in leaves of near ones, for queries that differ in their usable dimensions."""

    def __init__(self, units: np.ndarray, rows: np.ndarray):
        self.units, self.rows, self.boxes = units, rows, DonorBoxes(units.min(axis=1), units.max(axis=1))
        self.groups = DonorGroups((self.boxes.low + self.boxes.high) / 2, np.zeros(len(rows)))

    def _cosines(self, leaves: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Each point's cosines with the donors of its leaf; -1 for those without length in its dimensions."""
        members = self.units[leaves]
        lengths = np.sqrt(np.matmul(np.square(members), (~np.isnan(points)).astype(float)[:, :, None])[:, :, 0])
        return np.where(lengths > 0, np.matmul(members, np.nan_to_num(points)[:, :, None])[:, :, 0] / np.where(lengths > 0, lengths, 1.0), -1.0)

    def search(self, points: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_Leaves.search``."""
        floors = floors.copy()
        for new in _portions(np.flatnonzero(floors <= 0), CHUNK_CELLS // len(self.rows)):  # the nearest leaf gives them a floor
            nearest = self.groups.cosines(points[new], floors[new])[0].argmax(axis=1)
            floors[new] = np.maximum(floors[new], self._cosines(nearest, points[new]).max(axis=1))
        row, leaf = self.boxes.reaching(points, floors)
        top = np.concatenate([np.empty(0), *[self._cosines(leaf[some], points[row[some]]).max(axis=1) for some in _portions(np.arange(len(row)), WALK_QUERIES)]])
        np.maximum.at(floors, row, top)
        pairs = [(np.empty(0, int), np.empty(0, int))]
        for some in _portions(np.flatnonzero(top >= floors[row] - ROUNDING), WALK_QUERIES):
            pair, place = np.nonzero(self._cosines(leaf[some], points[row[some]]) >= floors[row[some], None] - ROUNDING)
            pairs.append((row[some[pair]], self.rows[leaf[some[pair]], place]))
        return tuple(map(np.concatenate, zip(*pairs)))


def _worth_scoring(queries: np.ndarray, floors: np.ndarray, donors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of queries and of donors that may be their best and reach their floors, in blocks."""
    if len(queries) * len(donors) <= LEAF_CELLS:
        yield np.arange(len(queries)), np.arange(len(donors))
        return
    units, usable = _units(donors), ~np.isnan(queries)
    leaves = _leaves(units)
    units, points, filled = units[leaves], np.where(usable, queries, 0.0), donors.any(axis=0)
    lengths = np.linalg.norm(points, axis=1)
    kinds, kind_of = np.unique(usable @ (1 << np.arange(usable.shape[1])), return_inverse=True)
    kind_of[(np.bincount(kind_of) * RARE < len(donors))[kind_of]] = -1  # rare ones are searched together
    for kind in range(-1, len(kinds)):
        alike = np.flatnonzero((kind_of == kind) & (lengths > 0))
        if not len(alike) or kind >= 0 and not filled[usable[alike[0]]].any():
            continue
        near = _Leaves(units, leaves, usable[alike[0]]) if kind >= 0 else _MixedLeaves(units, leaves)
        for own in _portions(alike, WALK_QUERIES):
            row, donor = near.search(np.where(usable[own], points[own] / lengths[own, None], np.nan), floors[own])
            order = np.argsort(row, kind="stable")
            row, donor = row[order], donor[order]
            block = np.searchsorted(row, row) // BLOCK_PAIRS  # all pairs of a query are in one block
            for some in np.split(np.arange(len(row)), np.flatnonzero(np.diff(block)) + 1) if len(row) else []:
                yield own[np.unique(row[some])], np.unique(donor[some])


def _portions(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[at:at + max(1, size)] for at in range(0, len(rows), max(1, size))]


def _cuts(units: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the dimension and the value at which each set is halved; sets are halved where they spread most."""
    rows, cuts = np.resize(np.arange(len(units)), (1, -(-len(units) // 2 ** depth) * 2 ** depth)), []
    for _ in range(depth):
        widest, half = np.ptp(units[rows], axis=1).argmax(axis=1)[:, None], rows.shape[1] // 2
        rows = np.take_along_axis(rows, np.argpartition(units[rows, widest], half, axis=1), axis=1)
        cuts.append((widest[:, 0], units[rows[:, half], widest[:, 0]]))
        rows = rows.reshape(-1, half)
    return cuts


def _group_donors(donors: DataFrame, n_dims: int, n_donors: int) -> tuple[DataFrame, DonorGroups, DonorBoxes, np.ndarray]:
    """Donors (v0, v1, ... and other columns) with their bundle, the groups, their boxes, and the bundle of each group."""
    spark = donors.sparkSession
    vector = [f"v{i}" for i in range(n_dims)]
    depth = int(math.log2(min(GROUPS, max(1, 4 * math.sqrt(n_donors)))))
    wanted = GROUP_SAMPLE * 2 ** depth
    digest = F.xxhash64(*vector)
    sample = (donors.select(*vector).where(F.pmod(digest, F.lit(max(1, n_donors // (2 * wanted)))) == 0)
              .distinct().orderBy(digest, *vector).limit(wanted).toArrow())
    cuts = spark.sparkContext.broadcast(_cuts(_units(_matrix(sample, "v", n_dims)), depth) if sample.num_rows else [])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(_matrix(batch, "v", n_dims))
            group, rows = np.zeros(len(units), np.int64), np.arange(len(units))
            for dimension, value in cuts.value:
                group = 2 * group + (units[rows, dimension[group]] >= value[group])
            yield batch.append_column("group", pa.array(group))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in donors.schema)
    grouped = materialize(donors.mapInArrow(assign, f"{kinds}, group long"))
    length = F.sqrt(reduce(add, [F.col(v) * F.col(v) for v in vector]))
    # One row per group comes to the driver.
    sides = [of(F.col(v) / length).alias(f"{name}{i}") for name, of in (("low", F.min), ("high", F.max), ("mean", F.avg)) for i, v in enumerate(vector)]
    found = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("size"), *sides).orderBy("group").toArrow()
    group, size = (found.column(c).to_numpy() for c in ("group", "size"))
    pieces = -(-size // GROUP_DONORS)
    first = np.cumsum(pieces) - pieces
    least, most = BUNDLE_DONORS
    share = min(most, max(least, n_donors // (3 * spark.sparkContext.defaultParallelism)))
    before = np.cumsum(np.repeat(size / pieces, pieces)) // share
    bundle = np.unique(before, return_inverse=True)[1]
    places = spark.createDataFrame([(g, p, b) for g, at, n in zip(group.tolist(), first, pieces) for p, b in enumerate(bundle[at:at + n].tolist())],
                                   "group long, piece long, bundle long")
    counts = spark.createDataFrame(list(zip(group.tolist(), pieces.tolist())), "group long, pieces long")
    tiled = grouped.join(F.broadcast(counts), "group").withColumn("piece", F.pmod(digest, F.col("pieces"))).join(F.broadcast(places), ["group", "piece"])
    low, high, mean = (np.repeat(_matrix(found, side, n_dims), pieces, axis=0) for side in ("low", "high", "mean"))
    groups = DonorGroups(mean, np.linalg.norm(np.maximum(high - mean, mean - low), axis=1))
    return tiled.drop("group", "piece", "pieces"), groups, DonorBoxes(low, high), bundle


def nearest_donor(queries: DataFrame, donors: DataFrame, *, key_cols, query_dims, donor_dims,
                  order_cols, payload_cols, n_queries: int | None = None, n_donors: int | None = None,
                  decimals: int = 9, probes: int = 8, exact: bool = True) -> DataFrame:
    """Best donor for each query by cosine over the query's usable dimensions.

    ``queries``: ``key_cols`` identify a query (unique per row); ``query_dims``
    are its scaled values, null or NaN where a dimension is unusable.
    ``donors``: ``donor_dims`` are scaled values (no nulls), ``order_cols`` are
    long columns ranking tied donors (lowest first) and ``payload_cols`` are
    doubles copied from the winner.  The bundle of the most similar group gives a
    query its score to beat; without ``exact``, the result is the best donor in
    the bundles of the ``probes`` most similar groups.

    Returns ``key_cols``, ``donor_<order col>``, ``score`` and
    ``donor_<payload col>`` for every query that has a defined best score.
    """
    if len(query_dims) != len(donor_dims):
        raise ValueError("query and donor dimensions differ")
    spark = queries.sparkSession
    ship_package(spark)
    n_queries = queries.count() if n_queries is None else n_queries
    n_donors = donors.count() if n_donors is None else n_donors
    n_dims, n_keys = len(query_dims), len(key_cols)
    keys, vector = [f"k{i}" for i in range(n_keys)], [f"v{i}" for i in range(n_dims)]
    order, payload = [f"o{i}" for i in range(len(order_cols))], [f"p{i}" for i in range(len(payload_cols))]

    def renamed(df: DataFrame, cols, names, kind: str | None = None) -> list:
        return [(F.col(c).cast(kind) if kind else F.col(c)).alias(n) for c, n in zip(cols, names)]

    rows = donors.select(*renamed(donors, donor_dims, vector, "double"), *renamed(donors, payload_cols, payload, "double"),
                         F.struct(*renamed(donors, order_cols, order, "long")).alias("order"))
    rows = rows.where(F.greatest(*[F.abs(c) for c in vector], F.lit(0.0)) > 0)  # a donor without length has no score
    distinct = rows.groupBy(*vector, *payload).agg(F.min("order").alias("order")).select(*vector, *payload, "order.*")
    members, *groups = _group_donors(distinct, n_dims, n_donors)
    shared = spark.sparkContext.broadcast(groups)
    n_tasks = 4 * (int(groups[-1].max(initial=0)) + 1)  # so many that few bundles meet in one
    asked = queries.select(*renamed(queries, key_cols, keys), *renamed(queries, query_dims, vector, "double"))
    asked = asked.repartition(max(n_queries // 100_000, spark.sparkContext.defaultParallelism), *keys)
    key_kinds = ", ".join(f"{k} {asked.schema[k].dataType.simpleString()}" for k in keys)
    visit_kinds = f"{key_kinds}, {', '.join(f'{v} double' for v in vector)}, floor double, bundle long"
    result_kinds = ", ".join([key_kinds, "rounded long", *(f"{o} long" for o in order), *(f"{p} double" for p in payload), "score double"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every bundle that it must be searched in: first the nearest ones, then others that may reach its floor."""
        groups, boxes, bundles = shared.value
        count = min(1 if exact else probes, len(bundles))
        step = max(1, CHUNK_CELLS // max(1, len(bundles)))

        def choose(queries: np.ndarray, floors: np.ndarray, known: bool) -> np.ndarray:
            """Numbers of the queries and their bundles, as one number for each pair."""
            own = np.arange(len(queries))[:, None] * (bundles[-1] + 1)
            nearest = np.unique(own + bundles[np.argpartition(-groups.cosines(queries, floors)[0], count - 1, axis=1)[:, :count]])
            if not known:
                return nearest
            row, group = boxes.reaching(queries, floors)
            return np.setdiff1d(own[row, 0] + bundles[group], nearest)

        for batch in batches:
            if not batch.num_rows or not len(bundles):
                continue
            queries, known = _matrix(batch, "v", n_dims), "floor" in batch.schema.names
            floors = batch.column("floor").fill_null(-1.0).to_numpy(zero_copy_only=False) if known else np.full(batch.num_rows, -1.0)
            pairs = [choose(queries[at:at + step], floors[at:at + step], known) + at * (bundles[-1] + 1) for at in range(0, len(queries), step)]
            row, bundle = np.divmod(np.concatenate(pairs), bundles[-1] + 1)
            for cut in range(0, len(row), 100_000):
                rows = pa.array(row[cut:cut + 100_000])
                taken = batch.select([*keys, *vector]).take(rows).append_column("floor", pa.array(floors).take(rows))
                yield taken.append_column("bundle", pa.array(bundle[cut:cut + 100_000]))

    def score(asked: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by([(c, "ascending") for c in (*order, *payload)])  # the first of tied donors wins
        vectors, donors = _matrix(asked, "v", n_dims), _matrix(members, "v", n_dims)
        floors, rounded = asked.column("floor").to_numpy(), np.full(asked.num_rows, -np.inf)
        best, scores = np.full(asked.num_rows, -1), np.full(asked.num_rows, np.nan)
        for rows, near in _worth_scoring(vectors, floors, donors) if asked.num_rows and members.num_rows else []:
            donor, cosine = best_donors(vectors[rows], donors[near], decimals)
            value = np.where(donor >= 0, np.floor(cosine * 10.0 ** decimals + 0.5), -np.inf)
            donor = np.where(donor >= 0, near[donor], -1)
            wins = (value > rounded[rows]) | ((value == rounded[rows]) & (donor >= 0) & (donor < best[rows]))
            rows = rows[wins]
            best[rows], scores[rows], rounded[rows] = donor[wins], cosine[wins], value[wins]
        found = np.flatnonzero(best >= 0)
        rounded = rounded[found].astype(np.int64)
        donor = members.select([*order, *payload]).take(pa.array(best[found]))
        return pa.Table.from_arrays([*asked.select(keys).take(pa.array(found)).columns, pa.array(rounded), *donor.columns, pa.array(scores[found])],
                                    names=[*keys, "rounded", *order, *payload, "score"])

    def top(scored: DataFrame) -> DataFrame:
        best = F.min(F.struct((-F.col("rounded")).alias("rank"), "rounded", *order, *payload, "score")).alias("top")
        return scored.groupBy(*keys).agg(best).select(*keys, "top.*").drop("rank")

    def search(asked: DataFrame) -> DataFrame:
        """The best donor of each query over all bundles that it visits."""
        visitors, donors = asked.mapInArrow(visits, visit_kinds), members
        if n_queries > TILE_QUERIES:
            # Donors of bundles with very many visitors are copied to several tasks, which share these.
            # A tenth of the queries tells their number well enough; each query is still searched wherever it must be.
            tenth = asked.where(F.pmod(F.xxhash64(*keys), F.lit(10)) == 0).mapInArrow(visits, visit_kinds)
            tasks = F.ceil(10 * F.count(F.lit(1)) / TILE_QUERIES).alias("tasks")
            crowded = F.broadcast(materialize(tenth.groupBy("bundle").agg(tasks).where("tasks > 1")))  # a row for each bundle at most
            tasks = F.coalesce("tasks", F.lit(1))
            visitors = visitors.join(crowded, "bundle", "left").withColumn("part", F.pmod(F.xxhash64(*keys), tasks)).drop("tasks")
            donors = members.join(crowded, "bundle", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))).drop("tasks")
        else:
            visitors, donors = (rows.withColumn("part", F.lit(0)) for rows in (visitors, donors))
        # Small rows can mean long searches, so bundles aren't put together by their bytes.
        visitors, donors = (rows.repartition(n_tasks, "bundle", "part") for rows in (visitors, donors))
        return top(visitors.groupBy("bundle", "part").cogroup(donors.groupBy("bundle", "part")).applyInArrow(score, result_kinds))

    found = materialize(search(asked))
    if exact:
        floors = found.select(*keys, F.col("score").alias("floor"))
        found = top(found.unionByName(search(asked.join(F.broadcast(floors) if fits_broadcast(floors) else floors, keys, "left"))))
    else:
        rest = asked.join(found, keys, "left_anti").withColumn("floor", F.lit(-2.0))
        found = found.unionByName(search(rest))
    return found.select(*[F.col(k).alias(c) for k, c in zip(keys, key_cols)],
                        *[F.col(o).alias(f"donor_{c}") for o, c in zip(order, order_cols)], "score",
                        *[F.col(p).alias(f"donor_{c}") for p, c in zip(payload, payload_cols)])


def top_k_to_query(df: DataFrame, dims, query, k: int, order_cols, decimals: int = 9,
                   out: str = "score") -> DataFrame:
    """The ``k`` rows most cosine-similar to one constant query vector.

    Scores are compared at ``decimals`` places, ties by ``order_cols``.  Spark
    plans ``orderBy(...).limit(k)`` as a per-partition top-k merged on one
    task, so nothing beyond ``k`` rows per partition moves.
    """
    scored = df.withColumn(out, cosine_to_constant([F.col(c) for c in dims], list(query)))
    scored = scored.where(F.col(out).isNotNull()).withColumn(
        "__r", F.floor(F.col(out) * F.lit(float(10 ** decimals)) + F.lit(0.5)))
    top = scored.orderBy(F.desc("__r"), *[F.asc(c) for c in order_cols]).limit(k)
    return top.drop("__r")
