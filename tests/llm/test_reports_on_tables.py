"""The corpus reports that read named tables: columns, folds and digests against plain Python.

They run on the tables with nulls, repeated rows and repeated keys.
"""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash

from seriesmart.llm import decontamination, lattice_lm, quality, simhash, toxicity, vector_search
from tests.helpers import data_root

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd():
    return f"{data_root()}/odd"


def _rows(odd, table, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{odd}/{table}.parquet'").fetchall()


def _bytes(text):
    return (text or "").encode().lower()


def test_fingerprints_are_sixteen_hex_digits(spark, odd):
    def fingerprint(text):
        words = WORD.findall(_bytes(text))
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        set_in = np.zeros(64, dtype=int)
        for shingle in shingles:
            set_in += [xxhash.xxh64_intdigest(shingle, 42) >> bit & 1 for bit in range(64)]
        return f"{sum(1 << bit for bit in range(64) if 2 * set_in[bit] > len(shingles)):016x}"

    found = simhash.near_duplicates_from_tables(spark, odd)
    assert found.columns[:3] == ["doc_id", "fingerprint", "component_id"]
    expected = Counter((doc_id, fingerprint(text)) for doc_id, text in _rows(odd, "documents", "doc_id, text"))
    assert Counter((row.doc_id, row.fingerprint) for row in found.collect()) == expected


def test_benchmark_items_found_in_each_document(spark, odd):
    split = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _bytes(text))
    windows = defaultdict(set)
    for item, text in _rows(odd, "benchmark", "item_id, text"):
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])] |= {str(item)} if item is not None else set()
    sizes = {len(window) for window in windows}
    expected = Counter()
    for doc_id, text in _rows(odd, "documents", "doc_id, text"):
        words, hit, items = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    items |= windows[window]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc_id, len(words), len(hit), len(items), digest, bool(hit)] += 1
    found = decontamination.contaminated_documents_from_tables(spark, odd)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert found.columns[:6] == columns
    assert Counter(tuple(row)[:6] for row in found.collect()) == expected


def test_every_fiftieth_vector_is_asked_for(spark, odd):
    vectors = {}
    for vec_id, vector in _rows(odd, "embeddings", "DISTINCT vec_id, embedding"):
        if vec_id is not None and vector is not None and None not in vector and np.isfinite(vector).all():
            vectors.setdefault(vec_id, []).append(vector)
    found = vector_search.nearest_vectors_from_tables(spark, odd)
    assert [f"{name} {kind}" for name, kind in found.dtypes[:4]] == ["query_id bigint", "rank int", "vec_id bigint", "score bigint"]
    assert {row.query_id for row in found.collect()} == {i for i in vectors if i % 50 == 0}


@pytest.mark.parametrize("report, held_out", [
    (toxicity.toxicity_scores_from_tables, lambda crc: crc % 5 == 0),
    (quality.quality_scores_from_tables, lambda crc: crc % 3 == 1),
    (lattice_lm.text_probabilities_from_tables, lambda crc: crc % 10 == 0),
])
def test_scores_of_all_documents_and_their_folds(spark, odd, report, held_out):
    rows = report(spark, odd).collect()
    ids = Counter(doc_id for (doc_id,) in _rows(odd, "documents", "doc_id"))
    assert Counter(row.doc_id for row in rows) == ids
    for row in rows:
        if row.doc_id is not None:
            assert row.held_out == held_out(zlib.crc32(str(row.doc_id).encode()))
        if "predicted" in row:
            assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)
        else:
            assert row.n_known <= row.n_tokens and row.score <= 0
