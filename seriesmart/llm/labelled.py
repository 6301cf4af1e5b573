"""Folds and bounded training samples shared by the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id's decimal text, modulo the number of folds: stable across runs and tables."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_texts(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int
) -> tuple[list[str], list[str]]:
    """Texts labelled 1 and texts labelled 0, at most `per_class` of each, fetched to the driver.

    The sample is bounded by per_class * max_chars characters a class whatever the tables' size: the
    ids are drawn first, in hash order, from the narrow label table, and only their texts are read.
    Texts that are null, empty or longer than max_chars are no training examples; equal texts count once.
    """
    ids = None
    for value in (1, 0):
        drawn = (
            labels.where((F.col(label) == value) & F.col("doc_id").isNotNull())
            .select("doc_id", F.lit(value).alias("_label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
        )
        ids = drawn if ids is None else ids.unionByName(drawn)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(ids), "doc_id")
        .where((F.length("text") > 0) & (F.length("text") <= max_chars))
        .select("_label", "text")
        .collect()
    )
    ones = sorted({row["text"] for row in rows if row["_label"] == 1})
    zeros = sorted({row["text"] for row in rows if row["_label"] == 0})
    return ones, zeros
