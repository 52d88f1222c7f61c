"""Strings of bytes that several documents share, found with enhanced suffix arrays.

Documents are dealt into slices by text, so that copies meet and count once.  Every string
of the least length belongs to the lowest hash of the short strings inside it.  Equal
strings have the same one, wherever they stand, so it says where they meet:

1. Slices send these hashes, each once, and learn which of them occur elsewhere.
2. They send the stretches of text around repeated hashes, each distinct one once.
3. Where stretches of equal hash meet, their suffixes are sorted and a stack scan over the
   common prefix lengths yields the tree of intervals.  An interval whose members are not all
   preceded by the same byte is a maximal repeat, and all its members are occurrences.
4. Slices get the occurrences back and mark them in their texts.

Stretches end where the lowest hash changes.  A long repeat therefore comes as a chain of
overlapping groups.  A hash with very many surroundings would crowd one task, so its strings are dealt
out one by one.  The first bytes of a suffix, up to the least length, are compared by 64-bit
fingerprint, the others byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm.words import mix, order_of, row_sequence, row_sums, run_starts, text_bytes
from estatelab.session import ship_package

LEAST = 50                # bytes of the shortest repeat
SEED = 16                 # bytes of the strings whose hashes decide where repeats meet
SPAN = LEAST - SEED + 1   # of these in a string of the least length; also the most of them in a stretch
CROWD = 100               # a hash with more stretches in a slice is dealt out string by string
SLICE_BYTES = 8 << 20
PART_BYTES = 16 << 20
SUFFIXES = 1 << 19        # suffixes sorted at once
BLOCK = 1 << 16
LAST_ID = np.iinfo(np.int64).max

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def fingerprints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string of LEAST bytes: the lowest hash of the SEED bytes long strings inside it, and its own hash."""
    count = max(0, len(data) - LEAST + 1)
    lowest, own = np.empty(count, np.uint64), np.empty(count, np.uint64)
    shift = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    for at in range(0, count, BLOCK):
        by_length = {1: _BYTES[data[at:at + BLOCK + LEAST - 1]]}
        length = 1
        while 2 * length <= LEAST:
            h = by_length[length]
            by_length[2 * length] = h[:-length] * shift(length) + h[length:]
            length *= 2
        size = min(BLOCK, count - at)
        whole, done = np.zeros(size, np.uint64), 0
        for part in sorted(by_length, reverse=True):
            if LEAST & part:
                whole = whole * shift(part) + by_length[part][done:done + size]
                done += part
        own[at:at + size] = mix(whole)
        least, span = mix(by_length[SEED]), 1
        while 2 * span <= SPAN:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        lowest[at:at + size] = np.minimum(least[:size], least[SPAN - span:SPAN - span + size])
    return lowest, own


@dataclass
class Slice:
    """The distinct texts of a slice, in an order that depends on nothing but them, and the ids that have each."""
    texts: pa.Array
    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray   # smallest id of each text
    ids: np.ndarray     # all ids, by text
    text_of: np.ndarray

    @staticmethod
    def read(table: pa.Table) -> Slice:
        coded = table.column("text").combine_chunks().dictionary_encode()
        ids = table.column("ids").combine_chunks()
        text_of = coded.indices.to_numpy()[pc.list_parent_indices(ids).to_numpy()]
        ids = ids.flatten().to_numpy()
        first = np.full(len(coded.dictionary), LAST_ID)
        np.minimum.at(first, text_of, ids)
        order = pc.sort_indices(pa.table({"first": first, "text": coded.dictionary}), [("first", "ascending"), ("text", "ascending")]).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        texts = coded.dictionary.take(pa.array(order))
        return Slice(texts, *text_bytes(texts), first[order], ids, place[text_of])

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of strings with the same lowest hash: where they begin, how many strings, their hash; and each string's own hash."""
        lowest, own = fingerprints(self.data)
        inside = np.ones(len(self.data) + 1, bool)
        filled = self.offsets[:-1] < self.offsets[1:]
        begins, ends = self.offsets[:-1][filled], self.offsets[1:][filled]
        for back in range(1, LEAST):  # strings that would run over the end of their text
            inside[np.maximum(ends - back, begins)] = False
        inside = inside[:len(lowest)]
        starts = np.flatnonzero(np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1])])[:len(lowest)])
        counts = np.diff(np.append(starts, len(lowest)))
        starts, counts = starts[inside[starts]], counts[inside[starts]]
        return starts, counts, mix(lowest[starts]), own

    def id_at(self, places: np.ndarray) -> np.ndarray:
        """The smallest id of the text at each place."""
        return self.first[np.searchsorted(self.offsets, places, "right") - 1]


def _spread(values: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted hashes are cut so that each part holds a range of them."""
    return np.searchsorted(((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))


def _by_key(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of the values, where each distinct one begins in it, how often it occurs, and its smallest and largest id."""
    order = order_of(values)
    starts = run_starts(values[order])
    if not len(starts):
        return order, starts, starts, ids, ids
    return order, starts, np.diff(np.append(starts, len(order))), np.minimum.reduceat(ids[order], starts), np.maximum.reduceat(ids[order], starts)


def lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first, last + 1, common prefix) of each interval of a suffix array.

    lcp[i] is the common prefix of suffixes i - 1 and i; -1 where they have nothing to do with each other.
    """
    stack: list[tuple[int, int]] = []
    for i, common in enumerate([*lcp, -1]):
        left = i - 1
        while stack and stack[-1][0] > common:
            length, left = stack.pop()
            yield left, i, length
        if common >= 0 and (not stack or stack[-1][0] < common):
            stack.append((common, left))


def maximal_repeats(data: np.ndarray, own: np.ndarray, starts: np.ndarray, counts: np.ndarray, stretch: np.ndarray, offset: np.ndarray):
    """The maximal repeats among suffixes of stretches that hold `counts` strings of LEAST bytes.

    `own` has the hashes of these strings, by place in data; all suffixes with equal hashes must be
    given.  Returns the suffix array as (stretch, offset) and the repeats as (first, last + 1, length) in it.
    """
    head = own[starts[stretch] + offset]
    order = order_of(head)
    runs = run_starts(head[order])
    sizes = np.diff(np.append(runs, len(order)))
    order = order[np.repeat(sizes > 1, sizes)]
    stretch, offset, head = stretch[order], offset[order], head[order]
    place, rest = starts[stretch] + offset, counts[stretch] - 1 - offset
    runs = run_starts(head)
    if not len(runs):
        return stretch, offset, np.empty((0, 3), np.int64)
    # Where all suffixes of a run are equal, the run is one interval; others are sorted by the bytes that follow.
    whole = mix(head + mix(own[place + rest] + rest.astype(np.uint64)))
    ends = np.append(runs[1:], len(head))
    mixed = np.maximum.reduceat(whole, runs) != np.minimum.reduceat(whole, runs)
    found = [np.column_stack([runs[~mixed], ends[~mixed], rest[runs[~mixed]]])]
    if mixed.any():
        run = np.repeat(np.arange(len(runs)), ends - runs)
        at = np.flatnonzero(mixed[run])
        width = -(-SPAN // 8) * 8
        column = np.arange(width)
        following = data[np.minimum(place[at, None] + LEAST + column, len(data) - 1)] * (column < rest[at, None])
        words = np.ascontiguousarray(following).view(">u8").astype(np.uint64)
        ranked = np.lexsort((rest[at], *words.T[::-1], run[at]))
        following, to = following[ranked], at[ranked]
        stretch[at], offset[at], whole[at], rest[at] = stretch[to], offset[to], whole[to], rest[to]
        # Equal suffixes are one entry of the scan.
        entry = np.flatnonzero(np.concatenate([[True], whole[at[1:]] != whole[at[:-1]]]) | np.concatenate([[True], run[at[1:]] != run[at[:-1]]]))
        differ = following[entry[1:]] != following[entry[1:] - 1]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        lcp = np.minimum(common, np.minimum(rest[at[entry[1:]]], rest[at[entry[1:] - 1]]))
        lcp = np.concatenate([[-1], np.where(run[at[entry[1:]]] == run[at[entry[1:] - 1]], lcp, -1)])
        first, last = at[entry], at[np.append(entry[1:], len(at)) - 1] + 1
        tree = np.array(list(lcp_intervals(lcp.tolist())), np.int64).reshape(-1, 3)
        found.append(np.column_stack([first[tree[:, 0]], last[tree[:, 1] - 1], tree[:, 2]]))
        alone = (last - first > 1) & (rest[first] > np.maximum(lcp, np.append(lcp[1:], -1)))
        found.append(np.column_stack([first[alone], last[alone], rest[first[alone]]]))
    intervals = np.concatenate(found)
    # The byte before each suffix; at the start of a stretch it isn't known and counts as different from all.
    before = np.append(np.where(offset > 0, data[starts[stretch] + offset - 1].astype(np.int16), 256), 0)
    cuts = intervals[:, :2].ravel()
    least, most = np.minimum.reduceat(before, cuts)[::2], np.maximum.reduceat(before, cuts)[::2]
    intervals = intervals[(least != most) | (most == 256)]
    return stretch, offset, intervals + np.array([0, 0, LEAST])


def _shared(docs: DataFrame, id_column: str, text_column: str, every: bool) -> tuple[DataFrame, DataFrame]:
    """Texts by slice, and the occurrences that each slice has of maximal repeats.

    Without `every`, only those that a document with a smaller id has too.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(int(LAST_ID))).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices, parts = max(1, math.ceil(size / SLICE_BYTES)), max(1, math.ceil(size / PART_BYTES))

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by("text").aggregate([("id", "list")])
            yield from found.rename_columns({"id_list": "ids"}).select(["text", "ids"]).to_batches()

    texts = rows.mapInArrow(together, "text string, ids array<long>").withColumn("slice", F.pmod(F.xxhash64("text"), F.lit(slices)).cast("int"))

    def send_hashes(table: pa.Table) -> pa.Table:
        own = Slice.read(table)
        starts, _, keys, _ = own.stretches()
        order, first, counts, _, _ = _by_key(keys, starts)
        keys = keys[order[first]]
        cuts = _spread(keys, parts)
        return pa.Table.from_pylist([{"part": p, "slice": table.column("slice")[0].as_py(), "keys": keys[a:b].astype(np.uint32).tobytes(),
                                      "crowds": np.packbits(counts[a:b] > CROWD).tobytes()} for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b], sent)

    def judge(table: pa.Table) -> pa.Table:
        """Per hash: 1 if another slice has it too, and 2 more if some slice has very many stretches with it."""
        keys = [np.frombuffer(k.as_buffer(), np.uint32) for k in table.column("keys")]
        crowds = [np.unpackbits(np.frombuffer(c.as_buffer(), np.uint8), count=len(k)) for c, k in zip(table.column("crowds"), keys)]
        every_key = np.concatenate(keys)
        order = np.argsort(every_key, kind="stable")
        first = run_starts(every_key[order])
        lengths = np.diff(np.append(first, len(order)))
        marks = np.empty(len(order), np.uint8)
        marks[order] = np.repeat((lengths > 1) + 2 * np.maximum.reduceat(np.concatenate(crowds)[order], first), lengths)
        pieces = np.split(marks, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"slice": table.column("slice"), "part": table.column("part"), "marks": pa.array([m.tobytes() for m in pieces], pa.binary())})

    def send_stretches(table: pa.Table, judged: pa.Table) -> pa.Table:
        own = Slice.read(table)
        starts, counts, keys, prints = own.stretches()
        if not len(starts):
            return sent_text.empty_table()
        order, first, lengths, least, most = _by_key(keys, own.id_at(starts))
        marks = np.concatenate([np.frombuffer(m.as_buffer(), np.uint8) for m in judged.sort_by("part").column("marks")])
        marks = marks | (least != most)
        marks_of = np.empty(len(order), np.uint8)
        marks_of[order] = np.repeat(marks, lengths)
        one_by_one = (marks_of & 3) == 3
        some = (marks_of & 3) == 1
        # Long stretches, as of one repeated letter, are cut.
        pieces = -(-counts[some] // SPAN)
        cut = row_sequence(pieces) * SPAN
        single = row_sequence(counts[one_by_one])
        at = np.concatenate([np.repeat(starts[some], pieces) + cut, np.repeat(starts[one_by_one], counts[one_by_one]) + single])
        size = np.concatenate([np.minimum(np.repeat(counts[some], pieces) - cut, SPAN), np.ones(len(single), np.int64)])
        key = np.concatenate([np.repeat(keys[some], pieces), mix(prints[at[len(cut):]])])
        if not len(at):
            return sent_text.empty_table()
        same = mix(prints[at] + mix(prints[at + size - 1] + size.astype(np.uint64)))
        order, first, lengths, least, most = _by_key(same, own.id_at(at))
        by_part = order_of(key[order[first]])
        chosen = order[first[by_part]]
        cuts = _spread(key[chosen], parts)
        number = table.column("slice")[0].as_py()
        # Where the stretches stand stays with the slice: this row passes the next step as it is.
        places = at[order[np.repeat(first[by_part], lengths[by_part]) + row_sequence(lengths[by_part])]]
        out = [{"part": -1 - number, "slice": number, "base": 0, "text": places.astype(np.int32).tobytes(), "sizes": lengths[by_part].astype(np.int32).tobytes()}]
        for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                lengths_in_bytes = size[chosen[a:b]] + LEAST - 1
                text = own.data[np.repeat(at[chosen[a:b]], lengths_in_bytes) + row_sequence(lengths_in_bytes)]
                out.append({"part": p, "slice": number, "base": int(a), "text": text.tobytes(), "sizes": size[chosen[a:b]].astype(np.uint8).tobytes(),
                            "first": least[by_part[a:b]].tobytes(), "several": np.packbits((least != most)[by_part[a:b]]).tobytes()})
        return pa.Table.from_pylist(out, sent_text)

    def find(table: pa.Table) -> pa.Table:
        if table.column("part")[0].as_py() < 0:
            return pa.Table.from_pylist([{"slice": r["slice"], "places": r["text"], "counts": r["sizes"]} for r in table.to_pylist()], occurrences)
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
        sizes = read("sizes", np.uint8)
        row_of = np.repeat(np.arange(len(sizes)), [len(s) for s in sizes])
        number = np.concatenate([np.arange(len(s)) + base for s, base in zip(sizes, table.column("base").to_pylist())])
        several = np.concatenate([np.unpackbits(s, count=len(own)) for s, own in zip(read("several", np.uint8), sizes)]).astype(bool)
        counts, first = np.concatenate(sizes).astype(np.int64), np.concatenate(read("first", np.int64))
        data = np.concatenate(read("text", np.uint8))
        starts = np.cumsum(counts + LEAST - 1) - counts - LEAST + 1
        own = fingerprints(data)[1]
        stretch, offset = np.repeat(np.arange(len(starts), dtype=np.int32), counts), row_sequence(counts).astype(np.int32)
        turn = own[starts[stretch] + offset] % np.uint64(1 + len(stretch) // SUFFIXES)
        told = {n: [np.empty(0, np.int64)] for n in ("stretch", "offset", "length", "source", "name")}
        for k in range(int(turn.max()) + 1):
            chosen = np.flatnonzero(turn == k)
            # A stretch of several documents is in the suffix array twice.
            chosen = np.concatenate([chosen, chosen[several[stretch[chosen]]]])
            array, at, repeats = maximal_repeats(data, own, starts, counts, stretch[chosen], offset[chosen])
            if len(repeats):
                for name, values in occurrences_of(repeats, array, at, first, several, own, starts).items():
                    told[name].append(values)
        told = {n: np.concatenate(v) for n, v in told.items()}
        by_row = np.argsort(row_of[told["stretch"]], kind="stable")
        told = {n: v[by_row] for n, v in told.items() if len(v) == len(by_row)}
        cuts = np.searchsorted(row_of[told["stretch"]], np.arange(len(sizes) + 1))
        told["stretch"] = number[told["stretch"]]
        kinds = {"stretch": np.int32, "offset": np.uint8, "length": np.uint8, "source": np.int64, "name": np.int64}
        return pa.Table.from_pylist([{"slice": table.column("slice")[row].as_py(), **{n: v[a:b].astype(kinds[n]).tobytes() for n, v in told.items()}}
                                     for row, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b], occurrences)

    def occurrences_of(repeats, stretch, offset, first, several, prints, starts) -> dict[str, np.ndarray]:
        """The members of repeats that more than one document has."""
        cuts, ids = repeats[:, :2].ravel(), np.append(first[stretch], 0)
        source = np.minimum.reduceat(ids, cuts)[::2]
        shared = (np.maximum.reduceat(ids, cuts)[::2] > source) | np.maximum.reduceat(np.append(several[stretch], False), cuts)[::2]
        repeats, source = repeats[shared], source[shared]
        members = repeats[:, 1] - repeats[:, 0]
        at = np.repeat(repeats[:, 0], members) + row_sequence(members)
        repeat = np.repeat(np.arange(len(repeats)), members)
        if not every:
            wanted = several[stretch[at]] | (source[repeat] < first[stretch[at]])
            at, repeat = at[wanted], repeat[wanted]
        twice = several[stretch[at]]
        once = np.unique(np.column_stack([repeat, stretch[at], offset[at]])[twice], axis=0, return_index=True)[1]
        kept = np.concatenate([np.flatnonzero(~twice), np.flatnonzero(twice)[once]])
        at, repeat = at[kept], repeat[kept]
        found = {"stretch": stretch[at].astype(np.int64), "offset": offset[at], "length": repeats[repeat, 2], "source": source[repeat]}
        if every:
            begin, length = starts[stretch[at]] + offset[at], found["length"]
            found["name"] = mix(prints[begin] + mix(prints[begin + length - LEAST] + length.astype(np.uint64))).view(np.int64)
        return found

    def schema(text: str) -> pa.Schema:
        kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
        return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in text.split(", "))])

    hashes_kind = "part int, slice int, keys binary, crowds binary"
    text_kind = "part int, slice int, base long, text binary, sizes binary, first binary, several binary"
    found_kind = "slice int, places binary, counts binary, stretch binary, offset binary, length binary, source binary, name binary"
    sent, sent_text, occurrences = schema(hashes_kind), schema(text_kind), schema(found_kind)
    judged = texts.groupBy("slice").applyInArrow(send_hashes, hashes_kind).groupBy("part").applyInArrow(judge, "slice int, part int, marks binary")
    stretches = texts.groupBy("slice").cogroup(judged.groupBy("slice")).applyInArrow(send_stretches, text_kind)
    return texts, stretches.groupBy("part").applyInArrow(find, found_kind)


def _occurrences(own: Slice, found: pa.Table) -> dict[str, np.ndarray]:
    """Where repeats stand in a slice: start, length, smallest id that has the string, and its name."""
    kinds = {"stretch": np.int32, "offset": np.uint8, "length": np.uint8, "source": np.int64, "name": np.int64}
    told = found.filter(pc.is_valid(found.column("stretch")))
    read = {n: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in told.column(n) if x.is_valid] or [np.empty(0, kind)]) for n, kind in kinds.items()}
    if not told.num_rows:
        return {"start": np.empty(0, np.int64), **read}
    where = found.filter(pc.is_valid(found.column("places")))
    places, counts = (np.frombuffer(where.column(n)[0].as_buffer(), np.int32).astype(np.int64) for n in ("places", "counts"))
    begins = np.cumsum(counts) - counts
    times = counts[read["stretch"]]
    start = places[np.repeat(begins[read["stretch"]], times) + row_sequence(times)]
    more = {n: np.repeat(v, times) for n, v in read.items() if len(v)}
    return {**more, "start": start + more["offset"], "length": more["length"].astype(np.int64)}


def repeat_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All occurrences of maximal strings of 50 bytes or more that different texts share.

    One row for each occurrence: the group's name, the id, and start and length in bytes of the
    text.  Rows with equal texts count as one, under their smallest id.  Null ids count as the
    largest, null texts as empty.  In a run of one letter or the like, occurrences of longer
    strings come in steps and not at every place.
    """
    texts, found = _shared(docs, id_column, text_column, every=True)

    def tell(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("group", "id", "start", "length")})
        own = Slice.read(table)
        at = _occurrences(own, found)
        text = np.searchsorted(own.offsets, at["start"], "right") - 1
        ids = pa.array(own.first[text], mask=own.first[text] == LAST_ID)
        return pa.table({"group": at["name"], "id": ids, "start": at["start"] - own.offsets[text], "length": at["length"].astype(np.int64)})

    rows = texts.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(tell, "group long, id long, start long, length long")
    return rows.withColumnRenamed("id", id_column)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's text without the bytes that an earlier document already has in a string of 50 bytes.

    Earlier means a smaller id; rows with the same id don't count, and a null id is the largest.
    Strings are judged on the given texts, not on what is left of them.  Returns the id, n_bytes,
    n_removed, n_spans (removed runs) and kept: the remaining bytes, which can cut a letter.  Null
    texts are empty.
    """
    texts, found = _shared(docs, id_column, text_column, every=False)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return result.empty_table()
        own = Slice.read(table)
        at = _occurrences(own, found)
        later = at["source"] < own.id_at(at["start"]) if len(at["start"]) else np.empty(0, bool)
        change = np.zeros(len(own.data) + 1, np.int32)
        np.add.at(change, at["start"][later], 1)
        np.add.at(change, at["start"][later] + at["length"][later], -1)
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = own.offsets[:-1][own.offsets[:-1] < own.offsets[1:]]
        begins[edge] = gone[edge]
        sizes = np.diff(own.offsets)
        removed, spans = row_sums(gone.astype(np.int64), own.offsets), row_sums(begins.astype(np.int64), own.offsets)
        kept = own.data[~gone].tobytes()
        ends = np.cumsum(sizes - removed)
        pieces = [kept[a:b] for a, b in zip(ends - sizes + removed, ends)]
        # Other ids with the same text lose all of it.
        text, copy = own.text_of, (own.ids > own.first[own.text_of]) & (sizes[own.text_of] >= LEAST)
        return pa.table([pa.array(own.ids, mask=own.ids == LAST_ID), sizes[text], np.where(copy, sizes[text], removed[text]), np.where(copy, 1, spans[text]),
                         pa.array([b"" if c else pieces[t] for t, c in zip(text, copy)], pa.binary())], schema=result)

    result = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    rows = texts.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return rows.withColumnRenamed("id", id_column)


def cut_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that documents with smaller ids have, as a digest."""
    left = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
