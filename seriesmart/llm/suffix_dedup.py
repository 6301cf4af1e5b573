"""Removing passages that an earlier document holds, with a family of sparse suffix arrays.

Wanted are all strings of `length` bytes that start in a document and also in one with a smaller
doc_id. Sorting every suffix of a corpus is out of reach, so the suffixes are sampled by content: each
such string belongs to the smallest hash among its short substrings (its anchor), and neighbouring
strings with the same anchor form one stretch of text. Equal strings have equal anchors wherever they
stand, so comparing stretches with the same anchor loses no match.

1. Documents come in batches. A batch's stretches are sorted into a small suffix array and dealt out
   by anchor. Each task keeps a family of such arrays whose sizes grow geometrically: a new array is
   scanned against every level for stretches seen before, then added, and levels of like size merge.
2. A stretch seen before in a smaller document is removed whole. Where different stretches agree around
   their anchor, as at both ends of a shared passage, they are compared string by string: the strings'
   hashes pass through families of their own, dealt out by hash, however common the anchor is.
3. The removals are joined back to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.storage import written
from seriesmart.sources import read_table

LENGTH = 50
ANCHOR = 20
"""Bytes of the substrings that anchors are chosen from. Shorter ones give fewer stretches, but more
that share an anchor by chance."""

BATCH = 1024
"""Documents whose stretches are sorted together."""

_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def _hashes(data: bytes, width: int, places: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the `width` bytes from each place, or from every one; width is 8 at least."""
    count = len(data) - width + 1
    total = np.zeros(count if places is None else len(places), dtype=np.uint64)
    for offset in sorted({*range(0, width - 7, 8), width - 8}):
        words = np.ndarray((count,), dtype="<u8", buffer=data, offset=offset, strides=(1,))
        total += words if places is None else words[places]
        total *= _FACTORS[0]
        total ^= total >> np.uint64(29)
    total *= _FACTORS[1]
    return total ^ (total >> np.uint64(32))


class Stretches(NamedTuple):
    """The stretches of a text: where their strings start and end, and hashes that tell them apart.

    `left` and `right` cover the anchor and half of what a string can hold besides it on that side, and
    are 0 where no string of the stretch reaches so far.
    """

    anchor: np.ndarray
    first: np.ndarray
    end: np.ndarray
    whole: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def names(self) -> np.ndarray:
        return _names(self.whole, self.left, self.right)


def _names(whole: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit name for each stretch, from all its hashes."""
    sides = (left.astype(np.uint64) * _FACTORS[0]) ^ (right.astype(np.uint64) * _FACTORS[1])
    return (whole.astype(np.uint64) << np.uint64(32)) | (sides >> np.uint64(32))


def _stretches(data: bytes, length: int) -> Stretches:
    """Cut a text's strings of `length` bytes into runs that share the place of their anchor."""
    if len(data) < length:
        none = np.zeros(0, dtype=np.int64)
        return Stretches(none.astype(np.uint64), none, none, *[none.astype(np.uint32)] * 3)
    hashes, wide, reach = _hashes(data, ANCHOR), length - ANCHOR + 1, 1
    smallest, places = hashes, np.arange(len(hashes))
    while reach < wide:
        step = min(reach, wide - reach)
        later = smallest[step:] < smallest[:-step]  # of equal ones the first counts
        smallest = np.where(later, smallest[step:], smallest[:-step])
        places = np.where(later, places[step:], places[:-step])
        reach += step
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    end, anchor = np.append(first[1:], len(places)), places[first]
    view = memoryview(data)
    whole = [xxhash.xxh3_64_intdigest(view[a : b + length - 1]) for a, b in zip(first.tolist(), end.tolist(), strict=True)]
    side = (length - ANCHOR) // 2
    left, right = np.zeros(len(first), dtype=np.uint32), np.zeros(len(first), dtype=np.uint32)
    has_left, has_right = first <= anchor - side, end - 1 + length >= anchor + ANCHOR + side
    for values, own, start in ((left, has_left, anchor - side), (right, has_right, anchor)):
        values[own] = (_hashes(data, ANCHOR + side, start[own]) >> np.uint64(32)) | np.uint64(1)
    return Stretches(hashes[anchor], first, end, np.array(whole, dtype=np.uint64).astype(np.uint32), left, right)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _sorted_batches(length: int, slots: int):
    """Map documents to their batch's suffix array, cut by anchor into `slots` pieces."""

    def sort_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for start in range(0, len(frame), BATCH):
                batch = frame.iloc[start : start + BATCH]
                parts = []
                for place, text in enumerate(batch["text"]):
                    own = _stretches(_bytes(text), length)
                    if len(own.first):
                        parts.append((own.anchor, own.whole, own.left, own.right, np.full(len(own.first), place, "<u2")))
                if not parts:
                    continue
                anchors, whole, left, right, places = (np.concatenate(column) for column in zip(*parts, strict=True))
                slot = anchors % np.uint64(slots)
                order = np.lexsort((whole, slot))
                borders = np.searchsorted(slot[order], np.arange(slots + 1, dtype=np.uint64))
                documents = batch["doc_id"].to_numpy(dtype="<i8")
                rows = []
                for number in np.flatnonzero(np.diff(borders)):
                    own = order[borders[number] : borders[number + 1]]
                    used, names = np.unique(places[own], return_inverse=True)
                    rows.append((int(number), documents[used].tobytes(), names.astype("<u2").tobytes(),
                                 *[column[own].astype("<u4").tobytes() for column in (whole, left, right)]))
                yield pd.DataFrame(rows, columns=["slot", "documents", "places", "wholes", "lefts", "rights"])

    return sort_batch


class SuffixFamily:
    """Sorted arrays of distinct names of text, each with the smallest document that holds it.

    `add` takes a batch in any order of documents and returns the (document, name) pairs that turn out to
    repeat a smaller document. Every name passes through a logarithmic number of merges, and so do the
    `sides` that may come with it.
    """

    def __init__(self):
        self.levels: list[list[np.ndarray]] = []

    def add(self, names: np.ndarray, documents: np.ndarray, *sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        repeats, rows = _first_holders(names, documents, *sides)
        repeats = [repeats]
        for known, holders, *_ in self.levels:
            names, documents = rows[:2]
            at = np.minimum(np.searchsorted(known, names), len(known) - 1)
            met = known[at] == names
            old, new = holders[at[met]], documents[met]
            repeats.append((np.maximum(old, new)[old != new], names[met][old != new]))
            holders[at[met]] = np.minimum(old, new)
            rows = [column[~met] for column in rows]
        if len(rows[0]):
            self.levels.append(rows)
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            self._merge()
        documents, names = (np.concatenate(column) for column in zip(*repeats, strict=True))
        return documents, names

    def _merge(self) -> None:
        newer, older = self.levels.pop(), self.levels.pop()
        joined = [np.concatenate(pair) for pair in zip(older, newer, strict=True)]
        order = np.argsort(joined[0], kind="stable")
        self.levels.append([column[order] for column in joined])

    def unsettled(self) -> tuple[np.ndarray, np.ndarray]:
        """(document, name) of the stretches that may share a string with one of another document.

        A string reaches half of what surrounds its anchor on one side at least, so such stretches agree there.
        """
        while len(self.levels) > 1:
            self._merge()
        if not self.levels:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        names, documents, left, right = self.levels[0]
        shared = _in_several(left, documents) | _in_several(right, documents)
        return documents[shared], names[shared]


def _first_holders(names: np.ndarray, documents: np.ndarray, *sides: np.ndarray) -> tuple[tuple, list[np.ndarray]]:
    """The (document, name) pairs that repeat a smaller document of the batch, and one row for each name."""
    order = np.lexsort((documents, names))
    rows = [column[order] for column in (names, documents, *sides)]
    names, documents = rows[:2]
    leads = np.ones(len(names), dtype=bool)
    leads[1:] = names[1:] != names[:-1]
    again = documents > documents[leads][np.cumsum(leads) - 1]
    return (documents[again], names[again]), [column[leads] for column in rows]


def _in_several(sides: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether another document has the same side; 0 is none."""
    order = np.lexsort((documents, sides))
    ordered, holders = sides[order], documents[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    ends = np.append(starts[1:], len(ordered)) - 1
    several = np.empty(len(sides), dtype=bool)
    several[order] = np.repeat((holders[starts] != holders[ends]) & (ordered[starts] != 0), ends - starts + 1)
    return several


def _scan(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run a task's pieces through one suffix family per slot."""
    families: dict[int, SuffixFamily] = {}
    for frame in pieces:
        for row in frame.itertuples(index=False):
            documents = np.frombuffer(row.documents, "<i8")[np.frombuffer(row.places, "<u2")]
            family = families.setdefault(row.slot, SuffixFamily())
            whole, left, right = (np.frombuffer(column, "<u4") for column in (row.wholes, row.lefts, row.rights))
            yield _pairs(*family.add(_names(whole, left, right), documents, left, right), True)
    for family in families.values():
        yield _pairs(*family.unsettled(), False)


def _pairs(documents: np.ndarray, contexts: np.ndarray, whole: bool) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": documents, "context": contexts.view("int64"), "whole": whole})


def _packed(batch: int, slots: int, documents: np.ndarray, names: np.ndarray, known: bool) -> Iterator[tuple]:
    """Rows for `_compare`: strings go to the slot that their hash names, pairs found out already to any."""
    slot = np.full(len(names), batch % slots) if known else (names >> np.uint64(20)) % np.uint64(slots)
    order = np.argsort(slot, kind="stable")
    borders = np.searchsorted(slot[order], np.arange(slots + 1).astype(slot.dtype))
    for number in np.flatnonzero(np.diff(borders)):
        own = order[borders[number] : borders[number + 1]]
        used, places = np.unique(documents[own], return_inverse=True)
        yield int(number), known, used.astype("<i8").tobytes(), places.astype("<u2").tobytes(), names[own].astype("<u8").tobytes()


def _strings(length: int, slots: int):
    """Map documents to the hashes of all strings in their unsettled stretches, packed by batch and slot.

    Strings that repeat within a batch are found out at once, so a very common one leaves it once.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0
        for frame in batches:
            for start in range(0, len(frame), BATCH):
                batch, hashes, holders, number = frame.iloc[start : start + BATCH], [], [], number + 1
                for doc_id, text, unsettled in zip(batch["doc_id"], batch["text"], batch["unsettled"], strict=True):
                    data = _bytes(text)
                    own = _stretches(data, length)
                    chosen = np.isin(own.names().view("int64"), unsettled)
                    counts = (own.end - own.first)[chosen]
                    places = np.arange(counts.sum()) + np.repeat(own.first[chosen] - np.cumsum(counts) + counts, counts)
                    if len(places):
                        hashes.append(np.unique(_hashes(data, length, places)))
                        holders.append(np.full(len(hashes[-1]), doc_id, dtype=np.int64))
                if hashes:
                    (repeating, again), (names, documents) = _first_holders(np.concatenate(hashes), np.concatenate(holders))
                    rows = [*_packed(number, slots, documents, names, False), *_packed(number, slots, repeating, again, True)]
                    yield pd.DataFrame(rows, columns=["slot", "known", "documents", "places", "names"])

    return pack


def _compare(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run a task's strings through one family a slot; yields those that repeat, packed by document."""
    families: dict[int, SuffixFamily] = {}
    for frame in pieces:
        for row in frame.itertuples(index=False):
            documents = np.frombuffer(row.documents, "<i8")[np.frombuffer(row.places, "<u2")]
            names = np.frombuffer(row.names, "<u8")
            if not row.known:
                documents, names = families.setdefault(row.slot, SuffixFamily()).add(names, documents)
            order = np.argsort(documents, kind="stable")
            used, starts = np.unique(documents[order], return_index=True)
            packed = [part.tobytes() for part in np.split(names[order], starts[1:])] if len(used) else []
            yield pd.DataFrame({"doc_id": used, "strings": packed})


def repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each document that holds strings of smaller ones: doc_id, stretches and strings.

    `stretches` has the names of those all of whose strings repeat, `strings` the packed hashes of others.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    slots = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arrays = texts.mapInPandas(
        _sorted_batches(length, slots), "slot int, documents binary, places binary, wholes binary, lefts binary, rights binary"
    )
    found = written(arrays.repartition("slot").mapInPandas(_scan, "doc_id long, context long, whole boolean"))
    unsettled = found.where(~F.col("whole")).groupBy("doc_id").agg(F.collect_set("context").alias("unsettled"))
    strings = texts.join(unsettled, "doc_id").mapInPandas(
        _strings(length, slots), "slot int, known boolean, documents binary, places binary, names binary"
    )
    partly = strings.repartition("slot").mapInPandas(_compare, "doc_id long, strings binary")
    whole = found.where("whole").select("doc_id", "context")
    return whole.unionByName(partly, allowMissingColumns=True).groupBy("doc_id").agg(
        F.collect_set("context").alias("stretches"), F.collect_list("strings").alias("strings")
    )


def _removed(data: bytes, stretches, strings, length: int) -> np.ndarray:
    """Marks the bytes that repeated strings cover."""
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    if stretches is not None and len(data) >= length:
        own = _stretches(data, length)
        whole = np.isin(own.names().view("int64"), np.asarray(stretches, dtype=np.int64))
        edges[own.first[whole]] += 1
        edges[own.end[whole] + length - 1] -= 1
        if len(strings):
            known = np.unique(np.frombuffer(b"".join(strings), "<u8"))
            hashes = _hashes(data, length)
            at = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
            edges[at] += 1
            edges[at + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def _joined(documents: DataFrame, length: int) -> DataFrame:
    repeats = repeated_strings(documents, length).withColumnsRenamed({"stretches": "_stretches", "strings": "_strings"})
    return documents.where(F.col("doc_id").isNotNull()).join(repeats, "doc_id", "left")


def removal_summary(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of each document once repeats are removed.

    A byte goes if any string of `length` bytes that covers it also starts in a document with a smaller
    doc_id. Null texts are empty, rows without doc_id are left out, and rows that share a doc_id do not
    repeat each other.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def summary(texts: pd.Series, stretches: pd.Series, strings: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *own in zip(texts, stretches, strings, strict=True):
            data = _bytes(text)
            gone = _removed(data, *own, length)
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(bool(len(gone)) and bool(gone[0]))
            rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = _joined(documents.select("doc_id", "text"), length)
    return joined.select("doc_id", summary("text", "_stretches", "_strings").alias("_")).select("doc_id", "_.*")


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated strings cut from their texts; other columns and untouched texts stay.

    Where a cut splits a character, its remaining bytes go too. Rows without doc_id stay as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, stretches: pd.Series, strings: pd.Series) -> pd.Series:
        out = []
        for text, *own in zip(texts, stretches, strings, strict=True):
            if text is not None and own[0] is not None:
                data = _bytes(text)
                kept = np.frombuffer(data, dtype=np.uint8)[~_removed(data, *own, length)]
                text = kept.tobytes().decode("utf-8", "ignore")
            out.append(text)
        return pd.Series(out, dtype=object)

    named = _joined(documents, length).withColumn("text", cut("text", "_stretches", "_strings"))
    return named.select(*documents.columns).unionByName(documents.where(F.col("doc_id").isNull()))


def repeated_passages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """What removing strings of 50 bytes that earlier documents hold leaves of every document."""
    return removal_summary(read_table(spark, root, "documents"))
