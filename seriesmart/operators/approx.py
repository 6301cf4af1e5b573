"""Approximate aggregates for long histories.

Both sketches are mergeable aggregation buffers (HyperLogLog and Greenwald-Khanna), so they run in
the same partial/final aggregation as exact sums and never gather a group's rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.time import utc_date

# Size of the distinct-count sketch: 2^12 registers. Small counts are exact, large ones err by about 1.6%.
DISTINCT_LG_K = 12

# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_period(
    df: DataFrame, ts_col: str, value: Column, name: str = "distinct", period_name: str = "day",
    lg_k: int = DISTINCT_LG_K, count_name: str | None = None,
) -> DataFrame:
    """Per UTC day: estimated number of distinct values, optionally with the exact row count."""
    aggs = [F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0)).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(utc_date(F.col(ts_col)).alias(period_name)).agg(*aggs)


def approx_quantiles_by_group(
    df: DataFrame, keys: Sequence[Column], value_col: str, probabilities: Sequence[float],
    names: Sequence[str], count_name: str = "n", accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group: the exact count of non-NULL values and approximate quantiles of them."""
    values = df.where(F.col(value_col).isNotNull())
    grouped = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value_col, list(probabilities), accuracy).alias("__q"),
    )
    return grouped.select(
        *[c for c in grouped.columns if c != "__q"],
        *[F.get(F.col("__q"), i).alias(n) for i, n in enumerate(names)],
    )
