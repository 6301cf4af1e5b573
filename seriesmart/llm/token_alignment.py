"""Aligning the tokens of two tokenizers.

Both cut the same bytes, so wherever tokens of both end together, the text splits into groups: the least
stretches that each of them spells with whole tokens. The last tokens of a group are linked.

A text is aligned piece by piece. A fragment is what a range of its bytes yields: the tokens that end in the
range and the borders among them. Before the first border lies an open prefix, which belongs to a group that
began earlier; between borders are closed groups; behind the last is an open suffix. Joining the suffix of
one fragment with the prefix of the next closes a group, and as this is associative, the fragments of a very
long text are made by different tasks and joined in a tree.

Each range is encoded together with what surrounds it up to the nearest places where both tokenizers start
anew, so it gets the very tokens of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.storage import written
from seriesmart.llm.token_counts import PATTERN
from seriesmart.sources import read_table

RANGE = 1 << 17
"""Characters of a range. Shorter texts are a single one."""

FAN_IN = 16
"""Fragments that a task joins at a time."""

BATCH = 512
"""Ranges whose tokens a task holds at a time."""

NOTHING = (b"", b"", b"")
"""The packed fragment of a document without tokens."""

_FRESH_START = regex.compile(r"(?<=\S)(?= \p{L})")
"""A space and a letter after a visible character: both tokenizers start anew here."""

FRAGMENTS = "row long, doc_id long, part long, parts long, valid boolean, first binary, second binary, ends binary"
"""`first` and `second` hold the tokens of either tokenizer, `ends` a bit for each of them all: whether a group ends there."""


class TokenizerPair(NamedTuple):
    """The files of a byte-level tokenizer and of a piece model, as their contents."""

    byte_level: str
    pieces: bytes


def read_tokenizers(byte_level_path: str, piece_path: str) -> TokenizerPair:
    with open(byte_level_path, encoding="utf-8") as first, open(piece_path, "rb") as second:
        return TokenizerPair(first.read(), second.read())


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as: visible ones as themselves, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [value for value in range(256) if value not in visible]
    return {chr(value): value for value in visible} | {chr(256 + n): value for n, value in enumerate(hidden)}


def merge_ranks(byte_level: str) -> dict[bytes, int]:
    """The tokens of a byte-level tokenizer file that merging can make, with their ids, which have to rise with each merge."""
    model, alphabet = json.loads(byte_level)["model"], byte_alphabet()
    merges = ["".join(merge if isinstance(merge, list) else merge.split(" ")) for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merges]
    if any(a >= b for a, b in zip(ids, ids[1:])):
        raise ValueError("the ids of merged tokens must follow the order of the merges")
    return {bytes(alphabet[c] for c in token): model["vocab"][token] for token in [*alphabet, *merges]}


class Fragment(NamedTuple):
    """Tokens of a range by either tokenizer, and for each whether a group ends with it."""

    first: np.ndarray
    second: np.ndarray
    first_ends: np.ndarray
    second_ends: np.ndarray

    def packed(self) -> tuple[bytes, bytes, bytes]:
        ends = np.packbits(np.concatenate([self.first_ends, self.second_ends]))
        return self.first.astype("<u2").tobytes(), self.second.astype("<u2").tobytes(), ends.tobytes()

    def links(self) -> np.ndarray:
        """The last tokens of every group in order, each pair as one number: first id * 2^16 + second id."""
        return (self.first[self.first_ends].astype(np.int64) << 16) | self.second[self.second_ends]


def unpacked(first: bytes, second: bytes, ends: bytes) -> Fragment:
    a, b = np.frombuffer(first, "<u2"), np.frombuffer(second, "<u2")
    marks = np.unpackbits(np.frombuffer(ends, np.uint8), count=len(a) + len(b)).astype(bool)
    return Fragment(a, b, marks[: len(a)], marks[len(a) :])


def join_fragments(fragments: list[Fragment]) -> Fragment:
    """The fragment of neighbouring ranges.

    What follows the last end in one and precedes the first in the next becomes a group by itself.
    """
    return Fragment(*(np.concatenate(column) for column in zip(*fragments, strict=True)))


class Aligner:
    """Encodes texts with both tokenizers and finds where their tokens end together."""

    def __init__(self, pair: TokenizerPair):
        ranks = merge_ranks(pair.byte_level)
        self._first = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces)
        self._first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self._first_bytes[number] = token
        pieces = [(i, self._second.id_to_piece(i)) for i in range(self._second.get_piece_size())]
        self._second_bytes = [
            bytes([int(text[3:-1], 16)]) if self._second.is_byte(i) else text.replace("▁", " ").encode() for i, text in pieces]
        if max(len(self._first_bytes), len(self._second_bytes)) > 1 << 16:
            raise ValueError("vocabularies may have 65,536 tokens at most")
        self._first_lengths = np.array([len(token) for token in self._first_bytes])
        self._second_lengths = np.array([len(token) for token in self._second_bytes])

    def fragment(self, text: str, start: int, size: int) -> Fragment | None:
        """The fragment of `size` bytes from `start` on; None if either tokenizer does not spell the text.

        Texts begin with a space, which the second tokenizer adds by itself.
        """
        data, first, second = text.encode(), self._first.encode_ordinary(text), self._second.encode(text[1:])
        if (b"".join(map(self._first_bytes.__getitem__, first)) != data
                or b"".join(map(self._second_bytes.__getitem__, second)) != data):
            return None
        first, second = np.array(first, dtype=np.uint16), np.array(second, dtype=np.uint16)
        at = np.cumsum(self._first_lengths[first]), np.cumsum(self._second_lengths[second])
        marks = np.zeros(len(data) + 1, dtype=np.int8)
        marks[at[0]] = 1
        marks[at[1]] += 1
        ends = [marks[own] == 2 for own in at]
        if start == 0 and size == len(data):
            return Fragment(first, second, *ends)
        a, b = (slice(*np.searchsorted(own, [start, start + size], side="right")) for own in at)
        return Fragment(first[a], second[b], ends[0][a], ends[1][b])


@lru_cache(maxsize=1)
def _aligner(pair: TokenizerPair) -> Aligner:
    return Aligner(pair)


def _ranges(size: int):
    """Cut long texts into ranges of so many characters, each with the text around it that its tokens depend on."""

    def cut_text(text: str) -> tuple[list[int], list[int]]:
        """Where the ranges begin, and from where on each is encoded."""
        cuts, fresh = [0], [0]
        while len(text) - cuts[-1] > size:
            # Each range holds a fresh start, so that no text is encoded again and again.
            at, start = cuts[-1] + size, None
            for found in _FRESH_START.finditer(text, cuts[-1] + 1, at):
                start = found.start()
            if start is None:
                found = _FRESH_START.search(text, at)
                if found is None:
                    break
                start = at = found.start()
            cuts.append(at)
            fresh.append(start)
        return [*cuts, len(text)], fresh

    def cut_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for row, doc_id, text in zip(frame["row"], frame["doc_id"], frame["text"], strict=True):
                text = " " + text
                cuts, fresh = cut_text(text)
                for part, (cut, end, start) in enumerate(zip(cuts, cuts[1:], fresh)):
                    after = _FRESH_START.search(text, end) if end < len(text) else None
                    window = text[start : after.start() if after else len(text)]
                    yield pd.DataFrame({
                        "row": [row], "doc_id": [doc_id], "part": [part], "parts": [len(cuts) - 1], "text": [window],
                        "start": [len(text[start:cut].encode())], "size": [len(text[cut:end].encode())],
                    })

    return cut_batch


def _fragments(pair: TokenizerPair):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _aligner(pair)
        for frame in (whole.iloc[at : at + BATCH] for whole in batches for at in range(0, len(whole), BATCH)):
            found = []
            for text, start, size in zip(frame["text"], frame["start"], frame["size"], strict=True):
                fragment = own.fragment(text, start, size)
                found.append((fragment is not None, *(NOTHING if fragment is None else fragment.packed())))
            made = frame[["row", "doc_id", "part", "parts"]].reset_index(drop=True)
            yield made.join(pd.DataFrame(found, columns=["valid", "first", "second", "ends"]))

    return align


def _join(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Join the fragments of up to FAN_IN neighbouring ranges."""
    frame = frame.sort_values("part")
    valid, packed = bool(frame["valid"].all()), NOTHING
    if valid:
        packed = join_fragments([unpacked(*row) for row in zip(frame["first"], frame["second"], frame["ends"])]).packed()
    parts = -(-int(frame["parts"].iloc[0]) // FAN_IN)
    return pd.DataFrame([(key[0], frame["doc_id"].iloc[0], key[1], parts, valid, *packed)], columns=[
        "row", "doc_id", "part", "parts", "valid", "first", "second", "ends"])


def aligned(documents: DataFrame, pair: TokenizerPair, range_size: int = RANGE) -> DataFrame:
    """One whole fragment for every document: its tokens by either tokenizer and the borders of its groups.

    Texts that are null or empty, or that either tokenizer does not spell byte by byte, have no tokens.
    Rows that repeat stay apart.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    spelled = F.length("text") > 0
    one = rows.where(spelled & (F.length("text") < range_size)).select(
        "row", "doc_id", F.lit(0).cast("long").alias("part"), F.lit(1).cast("long").alias("parts"),
        F.concat(F.lit(" "), "text").alias("text"), F.lit(0).cast("long").alias("start"),
        (F.octet_length("text") + 1).cast("long").alias("size"))
    several = rows.where(F.length("text") >= range_size).mapInPandas(_ranges(range_size), one.schema).repartition("row", "part")
    short = one.mapInPandas(_fragments(pair), FRAGMENTS)
    long = written(several.mapInPandas(_fragments(pair), FRAGMENTS))
    most = long.agg(F.max("parts")).first()[0] or 1
    while most > 1:
        group = F.floor(F.col("part") / FAN_IN)
        long = long.groupBy("row", group.alias("group")).applyInPandas(_join, FRAGMENTS)
        most = -(-most // FAN_IN)
    none = F.lit(b"")
    empty = rows.where(~F.coalesce(spelled, F.lit(False))).select(
        "row", "doc_id", F.lit(0).cast("long").alias("part"), F.lit(1).cast("long").alias("parts"), F.lit(False).alias("valid"),
        none.alias("first"), none.alias("second"), none.alias("ends"))
    return short.unionByName(long).unionByName(empty).select("doc_id", "first", "second", "ends")


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count a task's links; it keeps one number for each different pair."""
    pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for frame in batches:
        own = [unpacked(*row).links() for row in zip(frame["first"], frame["second"], frame["ends"])]
        new, numbers = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *own]), return_counts=True)
        merged, places = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        pairs, counts = merged, np.bincount(places, np.concatenate([counts, numbers]), len(merged)).astype(np.int64)
    yield pd.DataFrame({"pair": pairs, "count": counts})


def link_counts(fragments: DataFrame) -> DataFrame:
    """pair and count: how often each two tokens are linked in all documents.

    Linked tokens end together, so one spells the end of the other. There are no more such pairs than the
    tokens of both vocabularies have ends, some hundred thousand, however large the corpus is.
    """
    partial = fragments.select("first", "second", "ends").mapInPandas(_count_pairs, "pair long, count long")
    return partial.groupBy("pair").agg(F.sum("count").alias("count"))


def groups_text(fragment: Fragment, names: np.ndarray) -> str:
    """Groups as text: `a1,a2|b1;a3|b2,b3` with the ids of both tokenizers in order. `names` has every id as text."""
    first, second, first_ends, second_ends = fragment
    borders = np.flatnonzero(first_ends) + 1, np.flatnonzero(second_ends) + 1
    # A token is preceded by its own kind and by the other's tokens of earlier groups, or of its own too.
    first_group = np.cumsum(first_ends) - first_ends
    second_group = np.cumsum(second_ends) - second_ends
    first_at = np.arange(len(first)) + np.concatenate([[0], borders[1]])[first_group]
    second_at = np.arange(len(second)) + borders[0][second_group]
    parts = np.full(2 * (len(first) + len(second)), ",", dtype=object)
    parts[2 * first_at], parts[2 * second_at] = names[first], names[second]
    parts[2 * first_at[first_ends] + 1], parts[2 * second_at[second_ends] + 1] = "|", ";"
    return "".join(parts[:-1].tolist())


ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def alignment_summary(documents: DataFrame, pair: TokenizerPair, range_size: int = RANGE) -> DataFrame:
    """doc_id and, for each document, its tokens, groups and links and how common the links are.

    n_best counts the links whose pair is the commonest of its second token, ties included; count_sum adds
    up how often each link's pair is linked in all documents. Documents without tokens have zeros and ''.
    """
    fragments = written(aligned(documents, pair, range_size))
    counted = link_counts(fragments).toPandas().sort_values("pair")
    pairs, counts = counted["pair"].to_numpy(dtype=np.int64), counted["count"].to_numpy(dtype=np.int64)
    second = pairs & 0xFFFF
    highest = np.zeros(int(second.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, second, counts)
    shared = documents.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[second]))

    @F.pandas_udf(ALIGNMENT)
    def summary(firsts: pd.Series, seconds: pd.Series, ends: pd.Series) -> pd.DataFrame:
        pairs, counts, best = shared.value
        rows, names = [], np.array([str(number) for number in range(1 << 16)], dtype=object)
        for row in zip(firsts, seconds, ends, strict=True):
            if not row[0]:
                rows.append((0, 0, 0, 0, 0, 0, ""))
                continue
            fragment = unpacked(*row)
            at = np.searchsorted(pairs, fragment.links())
            digest = hashlib.sha256(groups_text(fragment, names).encode()).hexdigest()
            rows.append((len(fragment.first), len(fragment.second), len(at), len(at), int(best[at].sum()),
                         int(counts[at].sum()), digest))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in ALIGNMENT.split(", ")])

    return fragments.select("doc_id", summary("first", "second", "ends").alias("_")).select("doc_id", "_.*")


def alignment_from_tables(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Align the byte-level and the piece tokenizer on all documents; their files are in `tokenizers` or $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pair = read_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return alignment_summary(read_table(spark, root, "documents"), pair)
