"""Shared strings against brute force over made-up texts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from estatelab.llm import repeated_strings as repeats

SCHEMA = "doc_id long, text string, id int, slice string, first int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 7, "k", 3) for i, t in rows], SCHEMA).repartition(3)


def by_brute_force(rows):
    """(id, bytes, removed, spans, what is left) of each row."""
    big = 1 << 63
    texts = [(big if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(i, first.get(text[at:at + 50], big))
    out = []
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((-1 if i == big else i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out)


def some_texts(seed, count):
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "a", "mañana", "go", "of", "日本", "x\x00", "\x00\x00"]) + rng.choice(["", "s", "ly"])
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    frequent = "this line stands in nearly every text of them all"
    texts = [" ".join(x for _ in range(rng.randint(0, 5)) for x in (" ".join(word() for _ in range(rng.randint(0, 9))), rng.choice([*passages, frequent]))) for _ in range(count)]
    return list(enumerate(texts + rng.choices(texts, k=count // 5) + ["a" * 300, "b" + "a" * 120, "a" * 49, "a" * 50, "ab" * 90, None, "", passages[0][:60]]))


@pytest.mark.parametrize("crowd, slice_bytes", [(100, 8 << 20), (2, 3000), (0, 20_000)])
def test_removal_equals_brute_force(spark, monkeypatch, crowd, slice_bytes):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(repeats, "PART_BYTES", 2 * slice_bytes)
    rows = some_texts(crowd, 150)
    random.Random(1).shuffle(rows)
    rows += [(None, rows[0][1]), (None, None), rows[1], rows[1], (rows[2][0], rows[3][1])]
    want = by_brute_force(rows)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(documents(spark, rows)).collect())
    assert sum(w[2] for w in want) > 1000 and got == want


def test_groups_have_all_occurrences(spark):
    rows = [r for r in some_texts(5, 60) if r[1] and "aaa" not in r[1] and "abab" not in r[1]]
    texts = {i: t.encode() for i, t in rows}
    groups = defaultdict(set)
    for r in repeats.repeat_groups(documents(spark, rows)).collect():
        groups[r.group].add((r.doc_id, r.start, r.length))
    assert len(groups) > 50
    first = {t: i for i, t in reversed(texts.items())}
    for members in groups.values():
        doc, start, length = next(iter(members))
        string = texts[doc][start:start + length]
        assert length >= 50 and len({d for d, _, _ in members}) > 1
        assert members == {(i, at, length) for t, i in first.items() for at in range(len(t)) if t.startswith(string, at)}


def test_intervals_of_a_suffix_array():
    # banana$: suffixes a, ana, anana, banana, na, nana
    assert sorted(repeats.lcp_intervals([-1, 1, 3, 0, 0, 2])) == [(0, 3, 1), (0, 6, 0), (1, 3, 3), (4, 6, 2)]


def test_texts_of_one_letter_and_empty_tables(spark):
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(documents(spark, [(1, "a" * 200_000), (2, "a" * 100_000 + "b"), (3, "c" * 60)])).collect()}
    assert got == {1: 0, 2: 100_000, 3: 0}
    assert repeats.remove_repeats(documents(spark, [])).count() == repeats.repeat_groups(documents(spark, [])).count() == 0
    assert repeats.remove_repeats(documents(spark, [(1, None), (2, "")])).where("n_bytes + n_removed + n_spans = 0").count() == 2
    assert np.array_equal(repeats.fingerprints(np.zeros(49, np.uint8))[0], [])
