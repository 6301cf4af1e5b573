"""Near-duplicate documents by SimHash, with links found by meeting in the middle.

Two fingerprints within a distance d share a point at most d / 2 bits from either. Every fingerprint
emits all such points; those that meet on one are compared. An odd distance leaves one bit over, so
the fingerprint is then cut into three blocks: one that holds a differing bit is left out, and the other
two differ in an even number of bits at most. Points then agree on 42 bits or more, so that few fingerprints
meet by chance even among billions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.components import smallest_reachable
from seriesmart.llm.storage import cut_lineage
from seriesmart.sources import read_table

SHINGLES_AT_ONCE = 65_536


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a whole text: a bit is set if it is in over half the shingles' hashes.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. Texts shorter than a
    shingle count as one; a null or empty text has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        stop = min(count, start + SHINGLES_AT_ONCE)
        hashes = b"".join(xxhash.xxh64_digest(b" ".join(words[i : i + shingle_words]), 42) for i in range(start, stop))
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).astype(np.int64))

    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _variants(distance: int) -> list[tuple[int, int]]:
    """(mask of the bits looked at, bits to flip) for every point that a fingerprint emits."""
    left_out = [range(0)] if distance % 2 == 0 else [range(21), range(21, 42), range(42, 64)]
    looked_at = [[bit for bit in range(64) if bit not in block] for block in left_out]
    return [
        (_signed(sum(1 << bit for bit in bits)), _signed(sum(1 << bit for bit in flipped)))
        for bits in looked_at
        for count in range(distance // 2 + 1)
        for flipped in combinations(bits, count)
    ]


def fingerprint_links(nodes: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (node, other) of rows whose fingerprints differ in at most `distance` bits.

    `nodes` holds node and fingerprint, each fingerprint once: equal ones are merged before, so a large
    group of copies is one row here. Points of different blocks share one key column; should two of them
    be equal by chance, the comparison of whole fingerprints sorts the pair out.

    The points are joined by sorting: Spark expects no more bytes of them than of `nodes`, and would
    otherwise broadcast over a hundred rows a fingerprint through the driver.
    """
    points = F.array(
        *[F.struct(F.lit(mask).alias("mask"), F.lit(flip).alias("flip")) for mask, flip in _variants(distance)]
    )
    emitted = nodes.withColumn("_point", F.explode(points)).select(
        "node", "fingerprint",
        F.col("fingerprint").bitwiseAND(F.col("_point.mask")).bitwiseXOR(F.col("_point.flip")).alias("met"),
    )
    differing = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return (
        emitted.alias("a")
        .hint("merge")
        .join(emitted.alias("b").hint("merge"), F.col("a.met") == F.col("b.met"))
        .where((F.col("a.node") > F.col("b.node")) & (differing <= distance))
        .select(F.col("a.node").alias("node"), F.col("b.node").alias("other"))
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over links, for each document.

    Documents link when their fingerprints differ in at most `distance` bits; empty texts link to one
    another. Rows without doc_id are left out.

    Tables with a row for each text are joined by sorting, so that none of them is broadcast through the driver.
    """
    marked = cut_lineage(with_fingerprints(documents.where(F.col("doc_id").isNotNull()), shingle_words))
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    moved = smallest_reachable(fingerprint_links(nodes, distance))
    groups = nodes.join(moved.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The documents with the smallest doc_id of their group; a row that repeats a doc_id is dropped.

    Documents without doc_id cannot be told apart and stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = documents.where(F.col("doc_id").isNotNull()).join(kept.hint("merge"), "doc_id", "left_semi")
    named = named.dropDuplicates(["doc_id"])
    return reduce(DataFrame.unionByName, [named, documents.where(F.col("doc_id").isNull())]).select(*documents.columns)


def near_duplicates_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
