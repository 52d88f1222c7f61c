"""The prefix tree against plain dictionaries over made-up chat turns."""

import collections
import hashlib
import random

import pytest

from estatelab.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, first int"


def by_brute_force(rows, silent=()):
    turns = collections.defaultdict(list)
    for c in silent:
        turns[c] = []
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    nodes = collections.defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(c)
    below = lambda top: [n for n in nodes if n[:len(top)] == top]
    childless = lambda n: not any(len(m) == len(n) + 1 for m in below(n))
    return sorted((min(own), len(n), min(nodes[n[:-1]]) if n else -1, len(own), sum(len(m) == len(n) + 1 for m in below(n)), sum(map(childless, below(n))),
                   sum((len(nodes[m]) - 1) * len(m[-1][1].encode()) for m in below(n) if m),
                   hashlib.sha256(",".join(str(c) for c in sorted(own) if paths[c] == n).encode()).hexdigest()) for n, own in nodes.items())


def grown(spark, rows, silent=()):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    extra = spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None
    return sorted(tuple(-1 if v is None else v for v in r) for r in tree.prefix_tree(turns, extra).collect())


@pytest.mark.parametrize("shard_chars", [40, 2000, 8 << 20])
def test_equals_brute_force(spark, monkeypatch, shard_chars):
    monkeypatch.setattr(tree, "SHARD_CHARS", shard_chars)
    monkeypatch.setattr(tree, "IDS_TOGETHER", 7)
    rng = random.Random(1)
    words = ["", "yes", "no", "é", None]
    rows = [(c, t, rng.choice(["user", "user", None]), words[min(4, int(rng.expovariate(1)))]) for c in range(2, 90) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "the same") for c in range(200, 260) for t in range(3)]
    rows += [(300, t, "user", str(t % 2)) for t in range(200)]
    rows += [(5, 0, "user", "a second first turn"), (5, None, "user", "before it"), (None, 0, "user", "no id"), (2, 0, "user", "yes"), (2, 0, "user", "yes")]
    assert grown(spark, rows, silent=[1, 2, 400]) == by_brute_force(rows, silent=[1, 400])


def test_role_and_text_do_not_run_together_and_empty_tables(spark):
    rows = [(1, 0, "ab", "c"), (2, 0, "a", "bc")]
    assert grown(spark, rows) == by_brute_force(rows) and len(grown(spark, rows)) == 3
    assert grown(spark, []) == []
    assert grown(spark, [], silent=[7]) == by_brute_force([], silent=[7])
