"""Corpus operators against brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelab.llm import (bpe, components, language_id, language_model, license_scan, line_dedup, nearest_vectors, phrase_index, simhash,
                           toxicity, warc)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, id int, key string, words_removed int"


def documents(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "k", 3) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows and ids, bytes of every kind."""
    long = " ".join(random.Random(1).choices(["one", "two", "three", "four", "five"], k=60_000))
    return [(1, None), (2, ""), (3, " \n "), (4, long), (4, long), (5, "a\x00b é 日本 😀"), (None, "no id here"), (None, None), (6, "x" * 400_000), (7, "12 %%")]


def test_language_model_counts_exactly(spark, odd):
    rows = odd + [(k, f"the cat {k % 7} sat on the mat {k % 5}") for k in range(10, 60)]
    held = lambda i: i is not None and i % 10 == 0
    got = language_model.score_texts(documents(spark, rows), F.col("doc_id") % 10 == 0).collect()
    tokens = lambda text: (text or "").encode().lower().split() + [None]
    counts = collections.Counter(w for i, t in rows if not held(i) for w in tokens(t))
    total, norm = sum(counts.values()), math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    want = sorted((i or -1, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(sum(math.log10(counts[w] + 0.1) - norm for w in tokens(t)), 4)) for i, t in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert {r.train_tokens for r in got} == {total} and all(r.score < 0 for r in got)
    known = [r for r in got if r.doc_id and r.doc_id >= 10 and r.held_out]
    assert sum(r.score for r in known) > sum(r.base_score for r in known)


def test_language_model_scores_do_not_depend_on_filter_parts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_BYTES", 20_000)
    rng = random.Random(6)
    docs = documents(spark, [(k, " ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(60))) for k in range(500)])
    docs = docs.unionAll(docs.where("doc_id < 9"))
    scores = [{(r.doc_id, k): r.score for k, r in enumerate(language_model.score_texts(docs, F.col("doc_id") % 10 == 0, max_filter_bytes=size).orderBy("doc_id", "score").collect())} for size in (1 << 20, 20_000)]
    assert len(scores[0]) == 509 and scores[0] == pytest.approx(scores[1])


def test_frequent_word_is_counted_once_per_slice(spark):
    texts = language_model._prepared(documents(spark, [(k, "the " * 1000 + f"w{k}") for k in range(200)]).coalesce(1), "doc_id", "text", F.lit(False))
    sent = language_model._deal_words(texts, 4).where("part < 4").selectExpr("sum(octet_length(words) + octet_length(trained) + octet_length(row)) as n").first().n
    assert sent == 12 * 202  # the frequent word, the texts' end and a word of each text
    counts = language_model.word_statistics(texts, 4)
    assert (counts.tokens, counts.words, counts.rows.count()) == (200 * 1002, 202, 200)


def test_phrases_exact_and_near(spark, odd):
    item = " ".join(f"w{k}" for k in range(20))
    docs = documents(spark, odd + [(20, f"Start {item.upper()}, end"), (21, item.replace("w5 ", "w5 extra ")), (22, "w1 w2 w3")])
    items = spark.createDataFrame([(1, item), (1, item), (2, "two THREE"), (None, "w1 w2 w3"), (3, None), (4, "--")], "item_id long, text string")
    exact = {r.doc_id: r for r in phrase_index.contamination(docs, items).collect() if r.doc_id}
    assert (exact[20].n_words, exact[20].n_hit, exact[20]["items"], exact[20].contaminated) == (22, 20, [1], True)
    assert exact[21]["items"] == [1] and exact[21].n_hit == 14 + 3
    assert exact[22].n_hit == 3 and exact[22]["items"] == []
    words = odd[3][1].split()
    assert exact[4].n_hit == 2 * sum(a == "two" and b == "three" for a, b in zip(words, words[1:]))
    near = {r.doc_id: r for r in phrase_index.contamination(docs, items.where("item_id = 1"), slop=1).collect()}
    assert near[21].n_hit > exact[21].n_hit
    assert phrase_index.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("block", [500_000, 40])
def test_contamination_equals_brute_force(spark, monkeypatch, block):
    """Few different words, so that windows meet by chance too; small blocks search the items in turns."""
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block)
    rng = random.Random(11)
    text = lambda n: rng.choice([" ", "-", ", "]).join(rng.choices(["Aa", "b", "c7", "é"], k=n))
    items = [(k % 25, text(rng.choice([0, 1, 4, 5, 6, 9, 14]))) for k in range(30)] + [(None, text(6)), (40, None)]
    docs = [(k, text(rng.randint(0, 60))) for k in range(120)] + [(7, text(30)), (None, text(40)), (121, None), (122, items[6][1] + " zz" * 200)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for doc, own in docs:
        words, hit, found = split(own), set(), set()
        for item, passage in items:
            sought = split(passage)
            for window in {tuple(sought[at:at + 5]) for at in range(max(1, len(sought) - 4))} - {()}:
                places = [at for at in range(len(words) - len(window) + 1) if tuple(words[at:at + len(window)]) == window]
                hit |= {at + k for at in places for k in range(len(window))}
                found |= {item} if places and item is not None else set()
        want.append((doc or -1, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    got = phrase_index.contamination(documents(spark, docs).repartition(3), spark.createDataFrame(items, "item_id long, text string"), width=5).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in got) == sorted(want)


def test_repeated_passages_keep_their_first_place(spark, odd):
    passage = "\n".join(f"line {k} of the passage" for k in range(4))
    paragraph = " ".join(f"p{k}" for k in range(60))
    docs = documents(spark, odd + [(10, f"alpha\n{passage}\nbeta"), (11, f"gamma\n{passage}\ndelta"), (12, paragraph), (13, f"own\n{paragraph}\nwords")])
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "id", "key", "words_removed"]
    texts = {r.doc_id: r for r in got.collect()}
    assert texts[10].text == f"alpha\n{passage}\nbeta" and texts[12].text == paragraph
    assert texts[11].text == "gamma\ndelta" and texts[11].words_removed == 20
    assert texts[13].text == "own\nwords" and texts[1].text is None and texts[6].text == "x" * 400_000
    assert got.count() == docs.count()


def test_repeated_passages_inside_paragraphs(spark):
    text = lambda name, n: " ".join(f"{name}{k * k % 97}" for k in range(n))
    passage = text("p", 55)
    docs = documents(spark, [(1, f"{text('a', 30)} {passage} {text('b', 20)}"), (2, f"{text('c', 41)} {passage} {text('d', 33)}"),
                             (3, f"{text('e', 90)}\n{text('f', 17)}"), (4, "again " * 500)])
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[1].words_removed == got[3].words_removed == 0
    assert 30 <= got[2].words_removed <= 55
    left = got[2].text.split()
    assert left[:41] == text("c", 41).split() and left[-33:] == text("d", 33).split()


def test_repeated_lines_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP_BYTES", 3000)
    rng = random.Random(8)
    rows = [(k, "\n".join(rng.choice(["menu", "about us", "contact", f"own {k % 9}", "x y"]) for _ in range(rng.randint(0, 12)))) for k in range(150)]
    rows += [(k, "menu\nabout us\ncontact") for k in range(150, 220)] + [rows[3], rows[3], (None, rows[5][1])]
    seen, want = set(), []
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0])):
        lines = [line for line in text.split("\n") if line]
        gone = set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at:at + 3])
            gone |= set(range(at, at + 3)) if window in seen else set()
            seen.add(window)
        want += [(-1 if i is None else i, "\n".join(line for k, line in enumerate(lines) if k not in gone))] * rows.count((i, text))
    docs = documents(spark, rows).repartition(7)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(docs).collect()) == sorted(want)


def test_frequent_lines_are_sent_once_per_slice(spark):
    text = "one line\nanother line\na third line"
    found = line_dedup.repeated_lines(documents(spark, [(k, text) for k in range(500)]).coalesce(1))
    assert found.count() == 499


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 1 << 62, 3000, dtype=np.uint64)
    prints = np.unique(np.concatenate([prints, prints[:900] ^ (np.uint64(1) << rng.integers(0, 62, 900, dtype=np.uint64)), prints[0] ^ (np.uint64(3) << np.arange(60, dtype=np.uint64))]))
    labels = simhash.link_within(prints, 2)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    assert (labels == components.join_sets(np.arange(len(prints)), a, b)).all()
    index, shard = simhash.shards(prints, *simhash.fit_tree(rng.permutation(prints)[:500], 4), 1)
    places = collections.defaultdict(set)
    for i, s in zip(index.tolist(), shard.tolist()):
        places[i].add(s)
    assert all(places[i] & places[j] for i, j in zip(a.tolist(), b.tolist()))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, odd)).collect() if r.doc_id}
    assert got[1].fingerprint == "0" * 16 and {got[k].component_id for k in (1, 2, 3)} == {1} and got[4].component_id == 4


def test_fingerprints_equal_plain_counting(spark, odd):
    rng = random.Random(12)
    rows = odd[:6] + [(k, rng.choice([" ", "\n", " \t"]).join(rng.choices(["Ab", "c", "É", "dd,", "e\x85f"], k=rng.randint(0, 30)))) for k in range(10, 200)]
    want = []
    for doc, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want.append((doc, f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"))
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.fingerprint) for r in got) == sorted(want)


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 160)]
    roots = {r.node: r.root for r in components.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {roots[k] for k in range(2, 61)} == {1} and {roots[k] for k in range(101, 160)} == {100}


def test_bpe_equals_the_tokenizers_library(spark, odd):
    library, encoder = Tokenizer.from_file(VOCABULARY), bpe.Encoder(bpe.Vocabulary(VOCABULARY))
    parts = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\x00", "'s", "<|endoftext|>", "é", "日本", "😀", "12", "½", "...", "\r\n", " ", "​", "　", " hello"]
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert np.frombuffer(encoder(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids, text
    got = bpe.token_digests(documents(spark, odd[:6]), VOCABULARY).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got) == sorted(
        (i, len(ids), digest(",".join(map(str, ids))), digest(t or "")) for i, t in odd[:6] for ids in [library.encode(t or "", add_special_tokens=False).ids])


def test_languages_of_held_out_texts(spark, odd):
    words = {"aa": ["ka", "ki", "ku", "kra"], "bb": ["schö", "mü", "wäch", "zun"]}
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choices(words[lang], k=20)), lang) for k in range(300) for lang in words]
    docs = spark.createDataFrame(rows + [(1, None, "aa"), (2, "text", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id % 4 <> 2"))
    got = language_id.identify(docs.where("doc_id % 4 = 2 and lang is not null"), model).collect()
    assert got and all(r.lang_pred == r.lang and not r.rejected for r in got)
    other = documents(spark, [(k, " ".join(rng.choices(["qoph", "xylo", "vext", "jaw"], k=20))) for k in range(50)])
    assert language_id.identify(other, model).where("rejected").count() > 45  # a language that it never saw
    strange = {r.doc_id: r for r in language_id.identify(documents(spark, odd), model).collect()}
    assert all(strange[k].lang_pred == "und" and strange[k].rejected for k in (1, 2, 3, 7)) and strange[4].lang_pred in words
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit_languages(docs.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, odd):
    rng = random.Random(4)
    plain = ["market", "garden", "window", "river", "letter", "morning"]
    rows = [(k, " ".join(rng.choices(plain, k=40) + ([f"grumbo{rng.choice(['la', 'ti', 'nu'])}"] if k % 4 == 0 else [])), int(k % 4 == 0)) for k in range(800)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    got = toxicity.predict_toxicity(docs, labels, F.col("doc_id") % 5 == 0).where("held_out").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in got)
    other = [(k, " ".join(rng.choices(["markt", "garten", "fenster", "fluss"], k=40) + (["dummbatz"] if k % 4 == 0 else [])), int(k % 4 == 0)) for k in range(1000, 1400)]
    both = spark.createDataFrame([r[:2] for r in rows + other], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows + other], "doc_id long, toxic int")
    got = toxicity.predict_toxicity(*both, F.col("doc_id") % 5 == 0).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in got if r.doc_id >= 1000]) > 0.95  # fewer texts, in another language
    strange = toxicity.predict_toxicity(documents(spark, odd), labels.limit(0), F.lit(False)).collect()
    assert len(strange) == len(odd) and all(0 <= r.score <= 1 for r in strange)


def test_license_notices(spark, odd):
    filler = " ".join(f"f{k}" for k in range(100))
    texts = [(20 + k, f"{filler} {text} {filler}") for k, (_, text) in enumerate(license_scan.NOTICES)]
    got = {r.doc_id: [n.license for n in r.licenses] for r in license_scan.scan_licenses(documents(spark, odd + texts + [(50, filler)])).collect()}
    assert all(name in got[20 + k] for k, (name, _) in enumerate(license_scan.NOTICES))
    assert not any(got[k] for k in (1, 2, 4, 50))


def test_license_wordings_and_full_texts(spark):
    told = {"Licensed under the MIT License": "MIT", "Licensed under CC BY 4.0": "CC-BY-4.0", "Distributed under the ISC license": "ISC", "released under the GNU LGPL v2.1": "LGPL-2.1",
            "under the GNU Affero General Public License v3": "AGPL-3.0", "available under the Mozilla Public License 2.0": "MPL-2.0", "shared under Creative Commons Zero terms": "CC0-1.0",
            "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "LGPL-2.1"}
    full = [(name, text) for name, text in license_scan.known_notices() if len(text) > 600]
    cases = [(f"some words {text} and more", name) for text, name in told.items()] + [(f"some words {text} and more", name) for name, text in full]
    got = {r.doc_id: [n.license for n in r.licenses] for r in license_scan.scan_licenses(documents(spark, [(k, text) for k, (text, _) in enumerate(cases)])).collect()}
    assert len(full) == 21 and [got[k] for k in range(len(cases))] == [[name] for _, name in cases]


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 32))
    vectors[100:900] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (5004, [1.0])]
    got = collections.defaultdict(list)
    for r in nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    want = {q: [k for k in np.lexsort((np.arange(3000), -(vectors * vectors[q]).sum(axis=1))).tolist() if k != q][:10] for q in range(0, 3000, 100)}
    assert got[100] == want[100] == list(range(101, 111)) and set(got) == set(want)
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9


def test_archives_round_trip_and_repeat(spark, scratch):
    pages = spark.createDataFrame([(1, "u1", "same"), (2, "u\n2", "same"), (3, None, None), (4, "u4", ""), (5, "u5", "é" * 50_000), (6, "u6", "own"), (6, "u6", "own"), (None, "u", "same")],
                                  "page_id long, url string, html string")
    names = []
    for k in range(2):
        folder = os.path.join(scratch, f"run{k}")
        manifest = warc.write_archives(pages, folder, file_bytes=200)
        names.append({r.file: open(os.path.join(folder, r.file), "rb").read() for r in manifest.collect()})
    assert names[0] == names[1] and len(names[0]) > 1
    got = sorted((r.id or 0, r.payload_bytes, r.record_type, r.refers_to, r.payload) for r in warc.read_archives(spark, folder).collect())
    assert [g[:4] for g in got] == [(0, 4, "response", None), (1, 4, "revisit", 2), (2, 4, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None),
                                    (5, 100_000, "response", None), (6, 3, "response", None), (6, 3, "response", None)]
    assert got[5][4] == "é" * 50_000


def test_empty_tables(spark, scratch):
    none = documents(spark, [])
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert phrase_index.contamination(none, items).count() == phrase_index.contamination(none, items.limit(0)).count() == 0
    assert toxicity.predict_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(False)).count() == 0
    assert language_id.identify(none, language_id.fit_languages(none.withColumn("lang", F.lit("aa")))).count() == 0
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch).count() == warc.read_archives(spark, scratch).count() == 0
    assert language_model.score_texts(none, F.lit(False)).count() == 0
    assert simhash.near_duplicates(none).count() == line_dedup.remove_repeated_lines(none).count() == license_scan.scan_licenses(none).count() == 0
    assert bpe.encode_texts(none, VOCABULARY).count() == 0
    assert nearest_vectors.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
