"""Removing benchmark passages from training documents.

The benchmark's windows of ten words are broadcast as a set when they are few enough, and every
document's windows are looked up in it. Only DataFrame functions are used. A window of a document is
built only where its first two words open some benchmark window of that length, which spares most of
the work. Windows of a larger benchmark are joined by shuffling 128-bit hashes in place of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.url_filter import LOWER, UPPER
from seriesmart.sources import read_table

WINDOW = 10

BROADCAST_WINDOWS = 200_000
"""Benchmark windows that are broadcast at most; a larger set is joined by shuffling instead."""

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""What separates words once A-Z are lower-cased: ASCII other than letters and digits."""

_WORD_AND_GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words(text: Column) -> Column:
    """A text's words in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, _GAP), lambda word: word != "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct window of the benchmark's items with the items that hold it.

    An item of fewer words is one window; one without words has none.
    """
    split = benchmark.select("item_id", words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("_words") - window + 1))
    return (
        split.withColumn("_start", F.explode(starts))
        .groupBy(F.slice("_words", F.col("_start"), F.lit(window)).alias("window"))
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def _openings(known: DataFrame) -> dict[int, list]:
    """What opens the benchmark's windows of each length: single words, or hashes of the first two words."""
    first = F.col("window")[0]
    rows = known.select(F.size("window"), F.when(F.size("window") == 1, first), _opening(first, F.get("window", F.lit(1))))
    openings: dict[int, list] = {}
    for size, word, opening in rows.distinct().collect():
        openings.setdefault(size, []).append(word if size == 1 else opening)
    return openings


def _opening(word: Column, following: Column) -> Column:
    return F.xxhash64(word, following)


def _digest(window: Column) -> list[Column]:
    """Two hashes of a window that together stand for its words."""
    return [F.xxhash64(window).alias("_hash"), F.xxhash64(F.lit("second"), window).alias("_other_hash")]


def found_windows(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words and, for each benchmark window found in it, its first word's place, its length and items.

    Documents without any keep one row in which those are null.
    """
    known = benchmark_windows(benchmark, window)
    few = known.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    if few:
        openings = _openings(known)
    else:
        openings = {row[0]: None for row in known.select(F.size("window")).distinct().collect()}

    def opens(place: Column, sizes: list[int]) -> Column:
        """Whether a window of one of these lengths may begin at a place."""
        word, following = F.get("_words", place), F.get("_words", place + 1)
        longer = [opening for size in sizes if size > 1 for opening in openings[size]]
        found = _opening(word, following).isin(longer)
        return found | word.isin(openings[1]) if 1 in sizes else found

    def windows(size: int) -> Column:
        """The places and words of a document's windows of one length that may be the benchmark's."""
        places = F.filter("_places", lambda i: i + size <= F.size("_words"))
        if few and len(openings) > 1:
            places = F.filter(places, lambda i: opens(i, [size]))
        return F.transform(
            places, lambda i: F.struct(i.alias("start"), F.slice("_words", i + 1, F.lit(size)).alias("window"))
        )

    places = F.when(F.size("_words") > 0, F.sequence(F.lit(0), F.size("_words") - 1)).otherwise(F.array().cast("array<int>"))
    none = F.array().cast("array<struct<start:int,window:array<string>>>")
    candidates = (
        documents.select("doc_id", words(F.col("text")).alias("_words"))
        .withColumn("_places", F.filter(places, lambda i: opens(i, sorted(openings))) if few else places)
        .select("doc_id", F.size("_words").cast("long").alias("n_words"),
                F.explode_outer(F.concat(none, *[windows(size) for size in sorted(openings)])).alias("_found"))
        .select("doc_id", "n_words", "_found.*")
    )
    if few:
        joined = candidates.join(F.broadcast(known), "window", "left").withColumn("length", F.size("window"))
    else:
        hashed = candidates.select("doc_id", "n_words", "start", *_digest(F.col("window")))
        joined = hashed.join(
            known.select("items", F.size("window").alias("length"), *_digest(F.col("window"))), ["_hash", "_other_hash"], "left"
        )
    return joined.select(
        "doc_id", "n_words", F.when(F.col("items").isNotNull(), F.col("start")).alias("start"), "length", "items"
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, `places` of the words inside benchmark windows (from 0) and `items` found.

    Rows that share a doc_id are judged as one document; null texts have no words.
    """
    inside = F.when(F.col("items").isNotNull(), F.sequence(F.col("start"), F.col("start") + F.col("length") - 1))
    return found_windows(documents, benchmark, window).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list(inside))).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def without_benchmark(
    documents: DataFrame, benchmark: DataFrame, spans: bool = False, window: int = WINDOW
) -> DataFrame:
    """Drop the documents that hold a benchmark window or, with `spans`, only the words inside one.

    Documents without doc_id stay as they are.
    """
    dirty = contamination(documents.where(F.col("doc_id").isNotNull()), benchmark, window).where(F.size("places") > 0)
    if not spans:
        return documents.join(dirty.select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
    lead = F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    kept = F.filter(
        F.regexp_extract_all("text", F.lit(_WORD_AND_GAP), F.lit(0)),
        lambda _, place: ~F.array_contains("_places", place),
    )
    joined = documents.join(dirty.select("doc_id", F.col("places").alias("_places")), "doc_id", "left")
    cleaned = F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    return joined.withColumn("text", cleaned).select(*documents.columns)


def contaminated_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """How many words and which items of the benchmark every document holds."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("places") > 0).alias("contaminated"),
    )
