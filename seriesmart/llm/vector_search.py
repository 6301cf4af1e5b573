"""Exact top-k inner products of a query set against all vectors.

The longest vectors give each query a first threshold, and with it the length that a candidate needs
to reach it. Queries are put into levels by that length and cut into blocks; a candidate goes only to
the levels it is long enough for. Every block of queries meets every block of candidates in a task of
its own, so neither side is ever held whole. In a task the candidates are taken longest first. A
rotation found by singular value decomposition puts most of a vector's length into its leading
components; the product over those, plus the Cauchy-Schwarz bound on the rest, rules most candidates
out before their full product is computed. Bounds only skip work: results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmart.llm.storage import written
from seriesmart.sources import read_table

BLOCK = 4096
"""Rows of a block of queries or candidates, on average."""

SAMPLE = 4096
"""Vectors, at most, that the rotation is fitted on. They change the speed, never the result."""

SEEDS = 1024
"""Longest vectors, at most, that give every task a first threshold for each query."""

LEVELS = 64
"""Levels, at most, that queries are put into by the length a candidate needs."""

STRIDE = 512
"""Candidates bounded at a time."""


@dataclass(frozen=True)
class _Index:
    rotation: np.ndarray
    leading: int
    seed_ids: np.ndarray
    seeds: np.ndarray


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and `vector`, each component x as floor(scale * x); rows with a null vector, or one
    holding null or non-finite components, are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", whole.alias("vector")
    )


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Stack vectors; shorter ones count as zero in the components they lack."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _fit(vectors: DataFrame, width: int) -> _Index:
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    _, sizes, rotation = np.linalg.svd(_matrix(sample["vector"], width), full_matrices=True)
    power = np.cumsum(np.pad(sizes, (0, width - len(sizes))) ** 2)
    leading = int(np.searchsorted(power, 0.8 * power[-1])) + 1 if len(power) else 0
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = vectors.orderBy(length.desc(), "vec_id").limit(SEEDS).toPandas()
    return _Index(rotation.T, min(leading, width), longest["vec_id"].to_numpy(), _matrix(longest["vector"], width))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > 8 * k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= floor)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def _first_thresholds(query_ids: np.ndarray, queries: np.ndarray, index: _Index, k: int) -> np.ndarray:
    """Each query's k-th best product among the longest vectors: its k best are no lower."""
    if len(index.seed_ids) <= k:
        return np.full(len(queries), -np.inf)
    products = queries @ index.seeds.T
    products[query_ids[:, None] == index.seed_ids[None, :]] = -np.inf
    return np.partition(products, products.shape[1] - k, axis=1)[:, products.shape[1] - k]


def _search(query_ids, queries, least, ids, candidates, index: _Index, k: int) -> pd.DataFrame:
    """The k best candidates of this block for each query, but for those that cannot be among its k best."""
    lengths = np.linalg.norm(candidates, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, candidates, lengths = ids[order], candidates[order], lengths[order]
    turned_q, turned_c = queries @ index.rotation, candidates @ index.rotation
    head = index.leading
    rest_q = np.linalg.norm(turned_q[:, head:], axis=1)
    rest_c = np.linalg.norm(turned_c[:, head:], axis=1)
    size_q = np.linalg.norm(queries, axis=1)

    found = [[] for _ in query_ids]
    for start in range(0, len(ids), STRIDE):
        part = slice(start, start + STRIDE)
        open_q = np.flatnonzero(size_q * lengths[start] * (1 + 1e-9) + 1e-6 >= least)
        if not len(open_q):
            break
        bound = turned_q[open_q, :head] @ turned_c[part, :head].T + rest_q[open_q, None] * rest_c[None, part]
        slack = 1e-9 * size_q[open_q, None] * lengths[None, part] + 1e-6
        rows, columns = np.nonzero(bound + slack >= least[open_q, None])
        borders = np.searchsorted(rows, np.arange(len(open_q) + 1))
        for row, q in enumerate(open_q):
            chosen = columns[borders[row] : borders[row + 1]] + start
            chosen = chosen[ids[chosen] != query_ids[q]]
            if len(chosen):
                found[q].append((ids[chosen], candidates[chosen] @ queries[q]))
                scores = np.concatenate([s for _, s in found[q]])
                names = np.concatenate([i for i, _ in found[q]])
                best = _best(scores, names, k)
                found[q] = [(names[best], scores[best])]
                if len(best) == k:
                    least[q] = max(least[q], scores[best[-1]])
    parts = [
        pd.DataFrame({"query_id": query_ids[q], "vec_id": hits[0][0], "score": hits[0][1].astype("int64")})
        for q, hits in enumerate(found)
        if hits
    ]
    empty = pd.DataFrame({name: pd.Series(dtype="int64") for name in ("query_id", "vec_id", "score")})
    return pd.concat(parts) if parts else empty


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query its k highest integer inner products over `vectors`, itself left out.

    Both frames hold vec_id and `vector` as `integer_vectors` gives them. Ties go to the smaller
    vec_id; a query with fewer than k candidates returns them all. Products are exact up to 2^53.
    """
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width, blocks = size["width"] or 0, -(-size["n"] // BLOCK) or 1
    index = _fit(vectors, width)
    asked, candidates = _dealt(vectors, queries, index, width, k)

    def meet(asking: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        return _search(
            asking["vec_id"].to_numpy(dtype="int64"), _matrix(asking["vector"], width), asking["least"].to_numpy(),
            offered["vec_id"].to_numpy(dtype="int64"), _matrix(offered["vector"], width), index, k,
        )

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    found = (
        asked.withColumn("block", every_block).groupBy("query_block", "block")
        .cogroup(candidates.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("query_block", "block"))
        .applyInPandas(meet, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _dealt(vectors: DataFrame, queries: DataFrame, index: _Index, width: int, k: int) -> tuple[DataFrame, DataFrame]:
    """Queries with their first threshold `least` and their `query_block`, and candidates once for each
    `query_block` that they are long enough for."""

    @F.pandas_udf("double")
    def first_threshold(ids: pd.Series, asking: pd.Series) -> pd.Series:
        return pd.Series(_first_thresholds(ids.to_numpy(dtype="int64"), _matrix(asking, width), index, k))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    needed = F.when(length > 0, F.greatest(F.col("least") / length, F.lit(0.0))).otherwise(0.0)
    asked = written(
        queries.select("vec_id", "vector", first_threshold("vec_id", "vector").alias("least")).withColumn("needed", needed)
    )
    levels = min(LEVELS, -(-asked.count() // BLOCK))
    borders = sorted(set(asked.approxQuantile("needed", [i / levels for i in range(1, levels)], 0.001))) if levels > 1 else []

    def level(reached: Column) -> Column:
        """How many borders a length reaches."""
        return sum(((reached >= border).cast("int") for border in borders), F.lit(0))

    asked = asked.withColumn("level", level(F.col("needed")))
    sizes = dict(asked.groupBy("level").count().collect())
    slots = [-(-sizes.get(i, 0) // BLOCK) or 1 for i in range(len(borders) + 1)]
    ends = np.cumsum(slots).tolist()
    at = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("level") + 1)
    block = at([end - own for end, own in zip(ends, slots, strict=True)]) + F.pmod(F.xxhash64("vec_id"), at(slots))
    # Rounding must not keep a candidate from a level that it just reaches.
    offered = vectors.select("vec_id", "vector", level(length * (1 + 1e-9) + 1e-6).alias("level"))
    return (
        asked.select("vec_id", "vector", "least", block.cast("long").alias("query_block")),
        offered.select("vec_id", "vector", F.explode(F.sequence(F.lit(0), at(ends) - 1).cast("array<bigint>")).alias("query_block")),
    )


def nearest_vectors_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The five highest products of every fiftieth vector, by id, against all others."""
    vectors = integer_vectors(read_table(spark, root, "embeddings"))
    found = top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    return found.select("query_id", "rank", "vec_id", "score")
