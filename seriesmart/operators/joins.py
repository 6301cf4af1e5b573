"""Date-aligned joins of series.

Series are reduced to one row per key and day before they are joined, so join inputs are small.
Catalyst and adaptive execution choose the algorithm from runtime sizes; ``broadcast_right`` is for
sides whose size is bounded by construction (a single-day snapshot).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_date(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
    broadcast_right: bool = False,
) -> DataFrame:
    """Equi-join on two differently named date keys; both keys stay in the output.

    NULL keys never match. Duplicate keys multiply rows, as in any relational join.
    """
    clashes = {c.lower() for c in left.columns} & {c.lower() for c in right.columns}
    if clashes:
        raise ValueError(f"columns on both sides of the join: {sorted(clashes)}")
    other = F.broadcast(right) if broadcast_right else right
    return left.join(other, left[left_key] == other[right_key], how)


@dataclass(frozen=True)
class ChainStep:
    """One series to join onto the running table."""

    frame: DataFrame
    left_key: str
    right_key: str
    how: str = "left"
    broadcast: bool = False


def join_series_chain(base: DataFrame, steps: Sequence[ChainStep]) -> DataFrame:
    """Fold several series into one wide table in one lazy plan, each step with its own join type."""
    out = base
    for step in steps:
        out = join_on_date(out, step.frame, step.left_key, step.right_key, step.how, step.broadcast)
    return out
