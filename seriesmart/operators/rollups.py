"""Period rollups.

Every rollup is a ``groupBy(keys, period).agg(...)``: Spark aggregates each partition first and
shuffles only one row per group and partition, so a hot series or a busy day never lands whole in
one task. Picks ("the first tick of the day") are ``min`` over a struct whose leading fields are the
ordering, which keeps them in the same two-phase aggregation instead of a window sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.time import month_start, utc_date


def _period(ts_col: str, grain: str, is_date: bool) -> Column:
    day = F.col(ts_col) if is_date else utc_date(F.col(ts_col))
    if grain == "day":
        return day
    if grain == "month":
        return month_start(day)
    raise ValueError(f"unknown grain {grain!r}; use 'day' or 'month'")


def aggregate_by_period(
    df: DataFrame,
    ts_col: str,
    grain: str,
    aggs: Sequence[Column],
    keys: Sequence[str] = (),
    period_name: str = "period",
    is_date: bool = False,
) -> DataFrame:
    """Group by the optional series keys and the UTC day or month of a timestamp (or date)."""
    period = _period(ts_col, grain, is_date).alias(period_name)
    return df.groupBy(*[F.col(k) for k in keys], period).agg(*aggs)


def sum_by_day(df: DataFrame, ts_col: str, value_col: str, keys: Sequence[str] = (),
               name: str = "total", period_name: str = "day") -> DataFrame:
    """Daily sum of a measure; NULLs are ignored and an all-NULL day sums to NULL."""
    return aggregate_by_period(df, ts_col, "day", [F.sum(value_col).alias(name)], keys, period_name)


def count_by_day(df: DataFrame, ts_col: str, value_col: str, keys: Sequence[str] = (),
                 name: str = "count", period_name: str = "day") -> DataFrame:
    """Daily count of non-NULL values; a day without rows gives no row."""
    return aggregate_by_period(df, ts_col, "day", [F.count(value_col).alias(name)], keys, period_name)


def count_by_month(df: DataFrame, ts_col: str, value_col: str, keys: Sequence[str] = (),
                   name: str = "count", period_name: str = "month") -> DataFrame:
    """Monthly count of non-NULL values; NULL timestamps form their own group."""
    return aggregate_by_period(df, ts_col, "month", [F.count(value_col).alias(name)], keys, period_name)


def resample_monthly(df: DataFrame, date_col: str, value_col: str, keys: Sequence[str] = (),
                     name: str = "value", count_name: str | None = None) -> DataFrame:
    """Monthly mean of the non-NULL values (NULL when none), optionally with their count."""
    aggs = [F.avg(value_col).alias(name)]
    if count_name:
        aggs.append(F.count(value_col).alias(count_name))
    return aggregate_by_period(df, date_col, "month", aggs, keys, "month", is_date=True)


def earliest_by_day(df: DataFrame, ts_col: str, tie_col: str, value_col: str, keys: Sequence[str] = (),
                    period_name: str = "day") -> DataFrame:
    """Per series and UTC day: the earliest timestamp, the value of the tick there and the row count.

    Ties on the timestamp go to the smallest ``tie_col``; a NULL value is kept when it is first.
    """
    first = F.min(F.struct(F.col(ts_col).alias("ts"), F.col(tie_col).alias("tie"), F.col(value_col).alias("value")))
    grouped = aggregate_by_period(
        df, ts_col, "day", [first.alias("first"), F.count(F.lit(1)).alias("ticks")], keys, period_name
    )
    return grouped.select(
        *[F.col(k) for k in keys], period_name,
        F.col("first.ts").alias("first_ts"), F.col("first.value").alias(value_col), "ticks",
    )


def first_in_order_by_day(df: DataFrame, day_col: str, pos_col: str, value_col: str,
                          keys: Sequence[str] = ()) -> DataFrame:
    """Keep-first deduplication: per key and day, the value at the smallest position, even if NULL."""
    return df.groupBy(*[F.col(k) for k in keys], F.col(day_col)).agg(
        F.min_by(F.col(value_col), F.col(pos_col)).alias(value_col)
    )


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """A one-row frame holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))
