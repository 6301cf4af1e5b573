"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all ways to repeat or leave out documents that reach
it, entropy balancing picks the one closest to taking each document once: document rates of the form
exp(tilt * words), cut off at the most repeats allowed. The tilt is the root of the convex dual's
gradient and is found by Newton steps, for all sources in parallel. The rates are then rounded into
whole copies so that what rounding adds to long documents is taken back from shorter ones.

Only DataFrame functions are used. Documents are first counted by source and size class; there are at
most a few thousand classes a source however many documents it holds, so the solver's work is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmart.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 40
CLASSES_PER_DOUBLING = 64
SALTED_AT = 1000
"""Documents of one source and size class that are rounded together, on average at most."""


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """source, source_size and target: the words of all sources shared out by weight.

    No target exceeds max_repeats times its source's size; what that cuts off is shared out again by
    weight among the others. `sizes` holds one row a source with source_size; `weights` source and weight.
    """
    cap = F.col("source_size") * max_repeats
    by_cap = Window.orderBy(F.col("_cap_per_weight"), F.col("source"))
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shares = (
        sizes.join(weights.withColumnRenamed("source", "_source"), _same("source", "_source"))
        .withColumn("_cap", cap)
        .withColumn("_cap_per_weight", F.col("_cap") / F.col("weight"))
        .withColumn("_level", left_words / left_weight)
    )
    free = F.when(F.col("_level") <= F.col("_cap_per_weight"), F.struct("_cap_per_weight", "_level"))
    level = F.coalesce(F.min(free).over(everything)["_level"], F.lit(float("inf")))
    return shares.withColumn("_final", level).select(
        "source", "source_size", F.least(F.col("_cap").cast("double"), F.col("_final") * F.col("weight")).alias("target")
    )


def _rate(tilt: Column, words: Column, max_repeats: int) -> Column:
    return F.least(F.lit(float(max_repeats)), F.exp(F.least(tilt * words, F.lit(50.0))))


def _tilt(classes: Column, target: Column, max_repeats: int) -> Column:
    """Newton's method on the logarithm of the words taken, kept inside a bracket around the root."""
    state = lambda tilt, low, high: F.struct(tilt.alias("tilt"), low.alias("low"), high.alias("high"))

    def step(at: Column, _: Column) -> Column:
        def add(total: Column, one: Column) -> Column:
            rate = _rate(at["tilt"], one["words"], max_repeats)
            taken = one["documents"] * one["words"] * rate
            slope = F.when(rate < max_repeats, taken * one["words"]).otherwise(0.0)
            return F.struct((total["taken"] + taken).alias("taken"), (total["slope"] + slope).alias("slope"))

        start = F.struct(F.lit(0.0).alias("taken"), F.lit(0.0).alias("slope"))

        def move(total: Column) -> Column:
            off = F.log(total["taken"]) - F.log(target)
            low, high = F.when(off < 0, at["tilt"]).otherwise(at["low"]), F.when(off > 0, at["tilt"]).otherwise(at["high"])
            newton = at["tilt"] - off * total["taken"] / total["slope"]
            inside = (total["slope"] > 0) & (newton > low) & (newton < high)
            following = F.when(F.abs(off) < 1e-9, at["tilt"]).when(inside, newton).otherwise((low + high) / 2)
            return state(following, low, high)

        return F.aggregate(classes, start, add, move)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), state(F.lit(0.0), F.lit(-50.0), F.lit(2.0)), step
    )["tilt"]


def _copies(classes: Column, tilt: Column, max_repeats: int) -> Column:
    """Whole copies for each class, longest documents first; each class makes up for the rounding before it."""

    def add(done: Column, one: Column) -> Column:
        wanted = one["documents"] * _rate(tilt, one["words"], max_repeats) + done["owed"] / one["words"]
        copies = F.greatest(F.lit(0.0), F.least(one["documents"] * max_repeats, F.round(wanted)))
        row = F.struct(one["class"].alias("class"), one["documents"].cast("long").alias("documents"),
                       copies.cast("long").alias("copies"))
        return F.struct(
            ((wanted - copies) * one["words"]).alias("owed"), F.concat(done["rows"], F.array(row)).alias("rows")
        )

    none = F.array().cast("array<struct<class:int,documents:bigint,copies:bigint>>")
    return F.aggregate(classes, F.struct(F.lit(0.0).alias("owed"), none.alias("rows")), add)["rows"]


def mix(documents: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add size, source_size, target, copies (0 to max_repeats) and taken = copies * size to each document.

    `documents` needs doc_id, source and text; every row counts, repeated ones too, and other columns
    stay, but for those named like an added one. A null source is a source like any other. Empty texts take no part: they get one copy and no
    words. A source missing from `weights`, or weighing nothing, is left out of the mix.
    """
    size_class = F.when(F.col("size") <= CLASSES_PER_DOUBLING, F.col("size")).otherwise(
        F.floor(F.log2("size") * CLASSES_PER_DOUBLING)
    )
    documents = documents.drop("source_size", "target", "copies", "taken")
    sized = documents.withColumn("size", word_count(F.col("text"))).withColumn("_class", size_class.cast("int"))
    counted = sized.groupBy("source", "_class").agg(F.count("*").alias("documents"), F.sum("size").alias("words"))
    one_class = F.struct(
        (F.col("words") / F.col("documents")).alias("words"), F.col("_class").alias("class"),
        F.col("documents").cast("double").alias("documents"),
    )
    sources = counted.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(F.collect_list(F.when(F.col("words") > 0, one_class)), asc=False).alias("classes"),
    )
    targets = source_targets(sources.select("source", "source_size"), weights.where(F.col("weight") > 0), max_repeats)
    solved = (
        targets.withColumnRenamed("source", "_source")
        .join(sources.select("source", "classes"), _same("_source", "source"))
        .withColumn("_tilt", _tilt(F.col("classes"), F.col("target"), max_repeats))
        .withColumn("_row", F.explode_outer(_copies(F.col("classes"), F.col("_tilt"), max_repeats)))
        .select("_source", "source_size", "target", F.col("_row.class").alias("_of"),
                F.col("_row.documents").alias("_documents"), F.col("_row.copies").alias("_copies"))
    )
    return _dealt(sized, solved, targets)


def _dealt(sized: DataFrame, solved: DataFrame, targets: DataFrame) -> DataFrame:
    """Deal each class's copies to its documents: the same number to each, the rest spread by hash order."""
    kept = [column for column in sized.columns if column != "_class"]
    known = sized.join(
        solved.where(F.col("_of").isNotNull()).select("_source", "_of", "_documents", "_copies"),
        _same("source", "_source") & (F.col("_class") == F.col("_of")), "left",
    ).drop("_source")
    salts = F.ceil(F.coalesce(F.col("_documents"), F.lit(1)) / SALTED_AT)
    # Documents without words form no class; their id spreads them.
    salt = F.when(F.col("size") > 0, F.pmod(F.xxhash64("doc_id", F.lit(1)), salts)).otherwise(F.xxhash64("doc_id"))
    order = Window.partitionBy("source", "_class", "_salt").orderBy(F.xxhash64("doc_id"), "doc_id")
    rest = F.col("_copies") % F.col("_documents")
    shift = F.pmod(F.xxhash64("_salt", "_class"), F.col("_documents")) * (F.col("_documents") > SALTED_AT).cast("int")
    upto = lambda rank: F.floor((rank * rest + shift) / F.col("_documents"))
    copies = F.floor(F.col("_copies") / F.col("_documents")) + upto(F.col("_rank")) - upto(F.col("_rank") - 1)
    return (
        known.withColumn("_salt", salt)
        .withColumn("_rank", F.row_number().over(order))
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(1).cast("int"))
        .join(targets.withColumnRenamed("source", "_source"), _same("source", "_source"))
        .select(*kept, "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, numbered from 1 in `copy`; documents with none go."""
    numbers = F.sequence(F.lit(1), F.col("copies"))
    return mixed.where("copies > 0").withColumn("copy", F.explode(numbers)).drop("copies", "taken")


def cycled_weights(documents: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources in code point order, null last, taken from the cycle again and again."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*[F.lit(w) for w in cycle]), place % len(cycle))
    return documents.select("source").distinct().select("source", weight.alias("weight"))


def mixed_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document."""
    documents = read_table(spark, root, "documents")
    mixed = mix(documents.select("doc_id", "source", "text"), cycled_weights(documents))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
