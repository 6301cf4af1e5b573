"""Duplicate groups, repeated passages, benchmark leaks and searches against brute-force versions.

All texts and vectors are made up for the tests.
"""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seriesmart.llm import decontamination, simhash, suffix_dedup, vector_search
from seriesmart.llm.components import smallest_reachable

DOCUMENTS = "doc_id LONG, text STRING, repeats STRING, component_id STRING, places STRING"
SYLLABLES = ["ra", "to", "mi", "ñu", "ke", "lo", "sa"]


def _text(rng, count):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count))


def _texts():
    """Plain, copied, edited, joined, repetitive, short, empty, null and long texts."""
    rng = random.Random(5)
    texts = [_text(rng, rng.randint(1, 120)) for _ in range(40)]
    passage = _text(rng, 30)
    texts += [texts[3], texts[3], texts[4].upper(), texts[5] + " " + texts[6], texts[7][20:], passage + texts[8]]
    texts += [texts[9] + "\n" + passage + "\n" + texts[10], "word " * 60, "word " * 45, "a" * 300, "a" * 120]
    changed = texts[11].split()
    changed[len(changed) // 2] = "other"
    return texts + [" ".join(changed), "", "", None, " \n ", "x", _text(rng, 9000), passage]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    ids = random.Random(1).sample(range(-50, 500), len(texts))
    return [(i, text, "r", "c", "p") for i, text in zip(ids, texts, strict=True)]


def test_simhash_groups(spark, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = {row[0]: fingerprint(row[1]) for row in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for i in marks:
            group[i] = min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3)
    frame = spark.createDataFrame(rows, DOCUMENTS)
    found = {row.doc_id: row for row in simhash.near_duplicate_groups(frame).collect()}
    assert {i: row.fingerprint % 2**64 for i, row in found.items()} == marks
    assert {i: row.component_id for i, row in found.items()} == group
    again = frame.unionByName(frame.limit(5)).unionByName(spark.createDataFrame([(None, "z", "", "", "")], DOCUMENTS))
    kept = simhash.one_of_each_group(again)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert kept.where("doc_id is null").count() == 1 and kept.columns == frame.columns


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_links_find_every_pair(spark, distance):
    rng = random.Random(distance)
    marks = {rng.getrandbits(64) for _ in range(20)}
    for mark in list(marks):
        marks |= {mark ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(4)}
    nodes = list(enumerate(sorted(marks)))
    frame = spark.createDataFrame([(i, m - (m >> 63 << 64)) for i, m in nodes], "node LONG, fingerprint LONG")
    found = {tuple(row) for row in simhash.fingerprint_links(frame, distance).collect()}
    assert found == {(i, j) for i, a in nodes for j, b in nodes if i > j and (a ^ b).bit_count() <= distance}


def test_fingerprint_points_are_not_broadcast(spark):
    nodes = spark.range(50).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint"))
    links = simhash.fingerprint_links(nodes)
    links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_groups_and_kept_documents_are_not_broadcast(spark):
    texts = spark.range(60).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("text"), F.col("id") % 50).alias("text"))
    kept = simhash.one_of_each_group(texts)
    assert sorted(row.doc_id for row in kept.collect()) == list(range(50))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)] + [(40, 41), (41, 42), (42, 40), (7, 7)]
    found = dict(smallest_reachable(spark.createDataFrame(links, "node LONG, other LONG")).collect())
    expected = dict.fromkeys(range(101, 161), 100) | dict.fromkeys(range(6, 30), 5) | {41: 40, 42: 40}
    assert found == expected


def _repeats(rows, length):
    """The marked bytes of every text, string by string."""
    seen, marks = {}, {}
    for doc_id, text in sorted((row[0], (row[1] or "").encode()) for row in rows):
        mark = bytearray(len(text))
        strings = [text[i : i + length] for i in range(len(text) - length + 1)]
        for i, string in enumerate(strings):
            if string in seen:
                mark[i : i + length] = b"\1" * length
        seen.update(dict.fromkeys(strings))
        marks[doc_id] = (text, bytes(mark))
    return marks


def test_repeated_strings(spark, rows, monkeypatch):
    expected = {}
    for doc_id, (text, mark) in _repeats(rows, 50).items():
        kept = bytes(byte for byte, gone in zip(text, mark, strict=True) if not gone)
        expected[doc_id] = (len(text), sum(mark), len(re.findall(b"\1+", mark)), hashlib.sha256(kept).hexdigest())
    frame = spark.createDataFrame(rows, DOCUMENTS).repartition(7)
    found = {row[0]: tuple(row)[1:] for row in suffix_dedup.removal_summary(frame).collect()}
    assert found == expected
    cut = suffix_dedup.without_repeats(frame)
    assert cut.columns == frame.columns and cut.count() == len(rows)
    texts = {row.doc_id: row.text for row in cut.collect()}
    untouched = [row for row in rows if expected[row[0]][1] == 0]
    assert all(texts[row[0]] == row[1] for row in untouched)


def test_a_common_phrase_is_compared_in_many_tasks(spark):
    rng = random.Random(12)
    phrase = "the same phrase of sixty bytes stands in each of these texts"
    rows = [(i, _text(rng, 8) + phrase + _text(rng, 8), "", "", "") for i in range(300)]
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    repeats = suffix_dedup.repeated_strings(documents)
    assert repeats.count() == 299 and all(row.strings for row in repeats.collect())
    marked = _repeats([row[:2] for row in rows], 50)
    removed = {row.doc_id: row.n_removed for row in suffix_dedup.removal_summary(documents).collect()}
    assert removed == {doc_id: sum(mark) for doc_id, (_, mark) in marked.items()}


def test_suffix_family_in_any_order_and_batch_size():
    rng = np.random.default_rng(3)
    contexts = rng.integers(0, 400, 3000).astype(np.uint64)
    documents = rng.integers(0, 500, 3000)
    smallest = {c: documents[contexts == c].min() for c in np.unique(contexts)}
    family, found, start = suffix_dedup.SuffixFamily(), set(), 0
    while start < len(contexts):
        part = slice(start, start := start + int(rng.integers(1, 200)))
        found |= set(zip(*(x.tolist() for x in family.add(contexts[part], documents[part])), strict=True))
        assert len(family.levels) <= 12
    assert found == {(d, c) for d, c in zip(documents.tolist(), contexts.tolist(), strict=True) if d > smallest[c]}


def test_contamination(spark, rows):
    rng = random.Random(9)
    items = [(1, rows[3][1]), (2, rows[12][1].upper().replace(" ", "--")), (10, "x"), (3, None), (4, "!!"), (5, "word word word")]
    items += [(6, _text(rng, 40)), (6, _text(rng, 40)), (None, rows[13][1])]
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall((text or "").encode().lower())
    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])] |= {str(item)} if item is not None else set()
    expected = {}
    for doc_id, text, *_ in rows:
        own, places, found = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    places |= set(range(i, i + size))
                    found |= windows[tuple(own[i : i + size])]
        expected[doc_id] = (len(own), sorted(places), sorted(found))
    frame = spark.createDataFrame(rows, DOCUMENTS)
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    found = decontamination.contamination(frame, benchmark).collect()
    assert {row.doc_id: (row.n_words, sorted(row.places), row["items"]) for row in found} == expected
    clean = decontamination.without_benchmark(frame, benchmark)
    assert {row.doc_id for row in clean.collect()} == {i for i, (_, places, _) in expected.items() if not places}
    spans = {row.doc_id: row.text for row in decontamination.without_benchmark(frame, benchmark, spans=True).collect()}
    for doc_id, text, *_ in rows:
        left = [w for i, w in enumerate(split(text)) if i not in expected[doc_id][1]]
        assert split(spans[doc_id]) == left


def test_a_large_benchmark_is_joined_instead_of_broadcast(spark, rows, monkeypatch):
    frame = spark.createDataFrame(rows, DOCUMENTS)
    benchmark = spark.createDataFrame([(1, rows[3][1]), (2, rows[12][1])], "item_id LONG, text STRING")
    answer = lambda: sorted((r.doc_id, sorted(r.places)) for r in decontamination.contamination(frame, benchmark).collect())
    broadcast = answer()
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 3)
    assert answer() == broadcast


@pytest.mark.parametrize("block", [7, 4096])
def test_top_inner_products(spark, block, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "SEEDS", 8)
    rng = np.random.default_rng(block)
    vectors = [(i, (rng.normal(size=12) * rng.choice([0.1, 1, 3])).tolist()) for i in range(60)]
    vectors += [(100 + i, vectors[4][1]) for i in range(9)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")] * 12), (203, [float("inf")] * 12), (204, [1.0] * 5), (205, [])]
    frame = spark.createDataFrame(vectors + odd, "vec_id LONG, embedding ARRAY<FLOAT>")
    usable = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)) for i, v in [*vectors, odd[4], odd[5]]}
    whole = vector_search.integer_vectors(frame)
    found = vector_search.top_inner_products(whole, whole.where("vec_id % 5 = 0")).collect()
    expected = set()
    for q in (i for i in usable if i % 5 == 0):
        product = lambda i: int(sum(a * b for a, b in zip(usable[q], usable[i])))
        best = sorted((i for i in usable if i != q), key=lambda i: (-product(i), i))[:5]
        expected |= {(q, rank, i, product(i)) for rank, i in enumerate(best, 1)}
    assert {(row.query_id, row["rank"], row.vec_id, row.score) for row in found} == expected


def test_short_vectors_stay_away_from_queries_they_cannot_answer(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=8) * (10 if i % 10 == 0 else 0.1)).tolist()) for i in range(1000)]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>"))
    queries = vectors.where("vec_id % 5 = 1")
    index = vector_search._fit(vectors, 8)
    asked, offered = vector_search._dealt(vectors, queries, index, 8, 5)
    blocks = asked.select("query_block").distinct().count()
    assert blocks >= 10 and asked.count() == 200
    assert offered.count() < 0.3 * blocks * vectors.count()


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([], "item_id LONG, text STRING")
    vectors = vector_search.integer_vectors(spark.createDataFrame([], "vec_id LONG, embedding ARRAY<FLOAT>"))
    for frame in (
        simhash.near_duplicate_groups(none), simhash.one_of_each_group(none), suffix_dedup.removal_summary(none),
        suffix_dedup.without_repeats(none), decontamination.contamination(none, items),
        decontamination.without_benchmark(none, items), vector_search.top_inner_products(vectors, vectors),
    ):
        assert frame.count() == 0
    some = none.unionByName(spark.range(1).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), *[
        F.lit("").alias(c) for c in ("repeats", "component_id", "places")]))
    assert decontamination.without_benchmark(some, items).count() == 1
