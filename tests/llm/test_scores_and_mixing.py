"""Classifiers on held-out texts, lattice probabilities, URL verdicts, token counts and source mixing.

All texts, URLs and insults are made up for the tests.
"""

import itertools
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmart.llm import lattice_lm, mixing, quality, token_counts, toxicity, url_filter
from seriesmart.llm.storage import written

SYLLABLES = ["ra", "to", "mi", "ñu", "ke", "lo", "sa", "ven", "dor"]


def _text(rng, count, extra=()):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]
    for word in extra:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def _labelled(spark, column, make):
    rng = random.Random(4)
    rows = [(i, make(rng, i % 2), i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, f"doc_id LONG, text STRING, {column} INT")
    return frame.select("doc_id", "text", F.lit("x").alias("score")), frame.select("doc_id", column), {r[0]: r[2] for r in rows}


def _accuracy(scored, truth):
    rows = scored.where("doc_id >= 300").collect()
    return sum((row.score >= 0.5) == truth[row.doc_id] for row in rows) / len(rows)


ODD_TEXTS = [(900, None), (901, ""), (902, " \n"), (903, "ra " * 200_000), (904, "\x00\ufffe")]


def test_toxicity_on_held_out_texts(spark):
    insults = ["grumblewort", "snotbag", "dreckling", "foulmug"]
    make = lambda rng, toxic: _text(rng, rng.randint(20, 90), rng.choices(insults, k=3) if toxic else ())
    documents, labels, truth = _labelled(spark, "toxic", make)
    model = toxicity.train_on_labels(documents, labels.where("doc_id < 300"))
    assert _accuracy(toxicity.with_toxicity(documents, model), truth) > 0.95
    odd = toxicity.with_toxicity(spark.createDataFrame(ODD_TEXTS, "doc_id LONG, text STRING"), model).collect()
    assert all(0 <= row.score < 0.5 for row in odd)


@pytest.mark.parametrize("letters, insults", [
    ("的一是在不了有和人这中大为上个国我以要他", ["笨蛋", "蠢货", "王八蛋"]),
    ("のにはをたがでてとしれさいるもな日本語人", ["バカ", "間抜け", "クズ野郎"]),
    ("กขคงจชดตนบปพมยรลวสหอาเแ", ["ไอ้โง่", "ปัญญาอ่อน", "งี่เง่า"]),
])
def test_toxicity_in_scripts_without_spaces(letters, insults):
    rng = random.Random(7)

    def make(toxic):
        clauses = ["".join(rng.choices(letters, k=rng.randint(8, 30))) for _ in range(6)]
        for i in rng.sample(range(6), 3 if toxic else 0):
            at = rng.randint(0, len(clauses[i]))
            clauses[i] = clauses[i][:at] + rng.choice(insults) + clauses[i][at:]
        return "\uFF0C".join(clauses)

    model = toxicity.train([make(True) for _ in range(150)], [make(False) for _ in range(150)])
    hits = toxicity._Hits(model.toxic, model.ordinary)
    is_toxic = lambda text: np.dot(model.weights, hits.features(text) + [1.0]) >= 0
    assert sum(is_toxic(make(True)) for _ in range(50)) >= 47
    assert sum(is_toxic(make(False)) for _ in range(50)) <= 3


def test_toxicity_windows_end_at_any_punctuation():
    words = lambda text: [word.decode() for word in toxicity._words(text)]
    assert words("You\u2014\u201CDreckling\u201D, don\u2019t\u2026 \u00BFÑu_x?") == ["you", "dreckling", "don", "t", "ñu", "x"]
    assert words("foul\u00ADmug cafe\u0301 \ud800 हिन्दी") == ["foulmug", "cafe\u0301", "हिन्दी"]
    assert words("abc笨蛋吗。x 好") == ["abc", "笨蛋", "蛋吗", "x", "好"]


def test_quality_on_held_out_texts(spark):
    make = lambda rng, good: _text(rng, rng.randint(20, 90)) if good else _text(rng, rng.randint(20, 90)).replace(" ", "!! ")
    documents, labels, truth = _labelled(spark, "quality", make)
    model = quality.train_on_labels(documents, labels.where("doc_id < 300"))
    assert _accuracy(quality.with_quality(documents, model), truth) > 0.95
    odd = quality.with_quality(spark.createDataFrame(ODD_TEXTS, "doc_id LONG, text STRING"), model).collect()
    assert all(0 <= row.score <= 1 for row in odd)


@pytest.mark.parametrize("size", [0, 1, quality.CHUNK - 1, quality.CHUNK, quality.CHUNK + 1, quality.BLOCK * quality.CHUNK + 3])
def test_quality_of_texts_that_end_near_a_border(size):
    random = np.random.default_rng(size)
    table = random.normal(size=(quality.WIDTH, 256, quality.FILTERS)).astype(np.float32)
    model = quality.QualityModel(table, random.normal(size=quality.FILTERS), random.normal(size=quality.FILTERS) / 10, 0.1)
    text = "".join(map(chr, random.integers(32, 127, size)))
    rows = max(1, math.ceil(size / quality.CHUNK))
    data = text.encode().ljust(rows * quality.CHUNK + quality.WIDTH - 1, b"\0")
    plain = np.array([sum(table[k, data[at + k]] for k in range(quality.WIDTH)) for at in range(rows * quality.CHUNK)])
    assert np.array_equal(quality._responses(np.frombuffer(data, np.uint8), table), plain)
    in_chunks = plain.reshape(rows, quality.CHUNK, quality.FILTERS)
    best, where = quality._strongest(quality._chunks(text), table)
    assert np.array_equal(best, in_chunks.max(axis=1)) and np.array_equal(where, in_chunks.argmax(axis=1))
    pooled = np.maximum(in_chunks.max(axis=1) + model.bias, 0).mean(axis=0)
    assert math.isclose(quality._probability(model, text), 1 / (1 + math.exp(-(pooled @ model.weights + 0.1))), rel_tol=1e-9)


def test_classifiers_without_examples():
    assert toxicity.train([], []).weights[-1] == 0
    assert 0 <= quality._probability(quality.train([], []), "a") <= 1
    assert quality._probability(quality.train(["good text"] * 3, []), "good text") > 0.5


def test_lattice_sums_all_segmentations():
    first = {b"": 0.1, b"a": 0.5, b"ab": 0.4}
    following = {b"a": 0.2, b"b": 0.3, b"ba": 0.1}
    log = lambda pieces: {piece: math.log(p) for piece, p in pieces.items()}
    lattice = lattice_lm.Lattice(log(first), log(following), math.log(0.4), 2)
    for size in range(1, 6):
        for word in map("".join, itertools.product("ab", repeat=size)):
            def ways(rest, pieces, word=word):
                here = 1.0 if not rest and pieces is following else 0.0
                return here + sum(p * ways(rest[len(x):], following) for x, p in pieces.items()
                                  if rest.startswith(x) and (x or pieces is first))
            assert math.isclose(math.exp(lattice.log_probability(word)), 0.4 * ways(word.encode(), first))


@pytest.mark.parametrize("frequent", [3, 1000])
def test_text_probabilities(spark, frequent, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", frequent)
    rng = random.Random(2)
    rows = [(i, _text(rng, 30).upper()) for i in range(30)] + ODD_TEXTS[:3] + [(905, "never seen wörds")]
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    found = {r.doc_id: r for r in lattice_lm.with_probabilities(frame, F.col("doc_id") < 20, lattice_lm.read_vocabulary()).collect()}
    tokens = {i: [w.decode() for w in (text or "").encode().lower().split()] + [None] for i, text in rows}
    counts = defaultdict(int)
    for i in range(20):
        for token in tokens[i]:
            counts[token] += 1
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(t in counts for t in own))
        assert math.isclose(found[i].base_score, base) and found[i].train_tokens == total and -math.inf < found[i].score < 0


def test_kinds_of_text_help_to_predict_its_words(spark):
    rng = random.Random(5)
    vocabularies = [_text(rng, 40).split(), _text(rng, 40).upper().split()[::-1]]
    vocabularies[1] = [word + "x" for word in vocabularies[1]]
    rows = [(i, " ".join(rng.choices(vocabularies[i % 2], k=60)), [None, "b"][i % 2]) for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")

    def score(kind):
        found = lattice_lm.with_probabilities(frame, F.col("doc_id") < 60, lattice_lm.read_vocabulary(), kind)
        return found.where("doc_id >= 60").agg(F.sum("score")).first()[0]

    assert score(F.col("lang")) > score(None) + 20 * 60 * 0.2
    assert math.isclose(score(None), score(F.lit("same")), rel_tol=0.01)


def test_every_kind_of_text_has_its_own_words(spark, monkeypatch):
    rng = random.Random(9)
    words = [[f"{word}{kind}" for word in _text(rng, 30).split()] + ["shared"] for kind in "abcdefghijk"]
    rows = [(i, " ".join(rng.choices(words[i % 11], k=40)), str(i % 11)) for i in range(165)] + [(7, "again", "7"), (900, None, None)]
    frame = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")

    def scores(columns):
        monkeypatch.setattr(lattice_lm, "KINDS", columns)
        found = lattice_lm.with_probabilities(frame, F.col("doc_id") < 110, lattice_lm.read_vocabulary(), F.col("lang"))
        return {row.doc_id: row.score for row in found.collect()}

    in_columns = scores(20)
    for columns in (8, 1):
        found = scores(columns)
        assert found.keys() == in_columns.keys()
        assert all(math.isclose(found[i], score, rel_tol=1e-9) for i, score in in_columns.items())


def test_url_verdicts(spark):
    rows = {
        "https://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/1?q": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://example.com/de": ("example.com", "/de", "com/", "allow"),
        "https://notexample.com": ("notexample.com", "", None, "allow"),
        "x://net/es/#a": ("net", "/es/", "net/es/", "block"),
        "http://cheap-pills.org/": ("cheap-pills.org", "/", None, "block"),
        "http://cheap-cheap.org/": ("cheap-cheap.org", "/", None, "allow"),
        "http://cheap.org/loans/cash": ("cheap.org", "/loans/cash", None, "block"),
        "http://sussex.org/?u=http://b": ("sussex.org", "/", None, "allow"),
        "http://a.org/XXX": ("a.org", "/XXX", None, "block"),
        "http://a.org/?q=free%20porn": ("a.org", "/", None, "block"),
        "http://a.org/?u=b%253Fq%253Dfree%252520p%6Frn": ("a.org", "/", None, "block"),
        "http://a.org/bets/casinos": ("a.org", "/bets/casinos", None, "block"),
        "http://a.org/loan/loans": ("a.org", "/loan/loans", None, "allow"),
        "http://a.org/adult-education?p=100%": ("a.org", "/adult-education", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "mine") for url in rows], "url STRING, verdict STRING")
    found = url_filter.with_url_verdict(pages, url_filter.PAGE_RULES).collect()
    assert {row.url: (row.host, row.path, row.rule, row.verdict) for row in found} == rows
    assert url_filter.with_url_verdict(pages.limit(0), ()).count() == 0


def test_token_trees_equal_whole_encoding():
    with open(token_counts.default_ranks_path(), "rb") as file:
        encoding = token_counts.byte_encoding(file.read())
    rng = random.Random(8)
    bits = [" ", "  ", "\n", "\n\n  ", "it's", "a", "B", "12", "!?", "ñ", " word", "\t", "'", "中", "🙂", "\x85", "\u2028", "の", "文字", "，", "ש"]
    for _ in range(60):
        text = "".join(rng.choice(bits) for _ in range(rng.choice([0, 3, 50, 2000])))
        tree = token_counts.TokenTree(text, encoding)
        assert tree.tokens == len(encoding.encode_ordinary(text))
        for _ in range(12):
            start = rng.randint(0, len(text) + 2)
            end = start + rng.choice([0, 1, 2, 30, 600])
            new = "".join(rng.choice(bits) for _ in range(rng.choice([0, 1, 2, 40, 700])))
            tree.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert (tree.chars, tree.tokens) == (len(text), len(encoding.encode_ordinary(text)))
            if rng.random() < 0.3:
                tree = token_counts.TokenTree.of_leaves(tree.stored_leaves(), encoding)
                assert "".join(tree.leaves) == text


def test_token_counts_read_little_of_a_long_text(spark):
    edit = "edits ARRAY<STRUCT<start: INT, stop: INT, replacement: STRING>>"
    rows = [(1, "some words " * 20_000, [(50_000, 50_004, "x")]), (2, None, None), (3, "a", [None, (None, None, None)])]
    frame = spark.createDataFrame(rows, f"doc_id LONG, text STRING, {edit}")
    found = {r.doc_id: r for r in token_counts.with_token_counts(frame, token_counts.default_ranks_path()).collect()}
    assert found[1].chars_encoded_again < 1000 and found[1].chars_after == 220_000 - 3
    assert (found[2].tokens_before, found[2].tokens_after, found[3].tokens_after) == (0, 0, 1)


def test_stored_leaves_take_later_edits(spark):
    """Made-up texts without spaces, edited in three calls that each go on from the stored leaves."""
    rng = random.Random(4)
    texts = {1: "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(20_000)), 2: "".join(rng.choice("かなをのはひらがなと漢字、") for _ in range(15_000)), 3: "", 4: None}
    path = token_counts.default_ranks_path()
    with open(path, "rb") as file:
        encoding = token_counts.byte_encoding(file.read())
    documents = spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING").withColumn("leaves", F.lit("mine"))
    stored = token_counts.with_token_leaves(documents, path).drop("text")
    for start, stop, new in [(9000, 9002, "新"), (0, 0, "題 "), (14_000, 14_900, "")]:
        edit = F.array(F.struct(F.lit(start).alias("start"), F.lit(stop).alias("stop"), F.lit(new).alias("replacement")))
        stored = written(token_counts.with_edited_leaves(stored.withColumn("edits", edit), path))
        for row in stored.collect():
            text = texts[row.doc_id] or ""
            texts[row.doc_id] = text = text[:start] + new + text[stop:]
            assert "".join(leaf.text for leaf in row.leaves) == text
            assert row.tokens_after == len(encoding.encode_ordinary(text)) and row.chars_encoded_again < 1000
    assert token_counts.with_token_leaves(documents.limit(0), path).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["b", "b", "b", "a", None, "é"]), "w " * int(rng.lognormvariate(4, 1.3))) for i in range(3000)]
    rows += [(5000, "tiny", "one two"), (5001, "blank", None), (5002, "a", None), (5003, "a", ""), rows[0]]
    documents = spark.createDataFrame(rows, "doc_id LONG, source STRING, text STRING").withColumn("target", F.lit("mine"))
    mixed = mixing.mix(documents, mixing.cycled_weights(documents)).collect()
    assert len(mixed) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for row in mixed:
        assert 0 <= row.taken <= 3 * row.size and row.taken == row.copies * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), itertools.cycle((5, 2, 1)), strict=False))
    expected, free = {}, set(sizes)
    while True:
        share = (sum(sizes.values()) - sum(expected.values())) / sum(weights[s] for s in free)
        over = {s for s in free if share * weights[s] > 3 * sizes[s]}
        if not over:
            break
        expected |= {s: 3 * sizes[s] for s in over}
        free -= over
    expected |= {s: share * weights[s] for s in free}
    for source, target in expected.items():
        assert math.isclose(targets[source], target, rel_tol=1e-9)
        assert abs(taken[source] - target) <= max(5, 0.01 * target)
    again = {(r.doc_id, r.taken) for r in mixing.mix(documents.repartition(5), mixing.cycled_weights(documents)).collect()}
    assert again == {(r.doc_id, r.taken) for r in mixed}
    assert mixing.mix(documents.limit(0), mixing.cycled_weights(documents.limit(0))).count() == 0


def test_pipeline_on_a_small_corpus(spark):
    import corpus_pipeline

    source = f"{os.environ['TEST_DATA_DIR']}/odd"
    documents = spark.read.parquet(f"{source}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source)
        assert docs.columns == documents.columns
    assert 0 < corpus_pipeline.run(spark, source).count()
