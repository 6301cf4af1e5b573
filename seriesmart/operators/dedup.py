"""Keyed picks and deduplication.

A pick keeps, per key, the row that ranks first by an ordering. It is written as
``row_number() == 1`` over a window: Spark then ranks inside each partition before the shuffle
(a per-partition top-1), so a key holding a third of the rows, or a block of repeated copies, sends
at most one row per partition across the network. For wide rows this is faster than an
aggregation carrying every column in its buffer. Orderings should end in a column that separates
rows which differ, so the pick is the same when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool) -> DataFrame:
    ordering = [F.col(c).desc_nulls_last() if newest else F.col(c).asc_nulls_last() for c in order]
    ranked = df.withColumn("__rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering)))
    return ranked.where(F.col("__rank") == 1).drop("__rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns kept."""
    return _pick(df, keys, order, newest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple, all columns kept."""
    return _pick(df, keys, order, newest=False)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies collapse into one row; NULLs compare equal to NULLs."""
    return df.distinct()
