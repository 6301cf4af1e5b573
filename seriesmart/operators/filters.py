"""Time filters relative to the refresh clock.

All bounds are literals computed from ``as_of``, so Catalyst folds them and the comparisons reach
the Parquet reader as pushed filters (and prune partitions when the column is a partition key).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.time import day_start, timestamp_literal, today_of, trailing_days_window, trailing_month_bound


def filter_trailing_months(df: DataFrame, month_col: str, as_of: datetime, months: int = 12) -> DataFrame:
    """Keep rows whose month is on or after the first of today's month minus ``months``.

    There is no upper bound: rows dated after ``as_of`` stay.
    """
    return df.where(F.col(month_col) >= F.lit(trailing_month_bound(as_of, months)))


def filter_trailing_days(df: DataFrame, ts_col: str, as_of: datetime, days: int = 365) -> DataFrame:
    """Keep rows with ``as_of - days <= ts <= as_of``; both ends are included."""
    start, end = trailing_days_window(as_of, days)
    ts = F.col(ts_col)
    return df.where((ts >= timestamp_literal(start)) & (ts <= timestamp_literal(end)))


def filter_pruned_range(
    df: DataFrame, month_col: str, ts_col: str, as_of: datetime, months: int = 12, days: int = 365
) -> DataFrame:
    """The coarse month bound ANDed with the exact instant range.

    The month predicate prunes month partitions, which Catalyst cannot derive from the timestamp.
    """
    return filter_trailing_days(filter_trailing_months(df, month_col, as_of, months), ts_col, as_of, days)


def filter_current_day(df: DataFrame, ts_col: str, as_of: datetime) -> DataFrame:
    """Keep rows whose timestamp falls on today's UTC date, the whole day."""
    today = today_of(as_of)
    ts = F.col(ts_col)
    return df.where((ts >= day_start(today)) & (ts < day_start(today + timedelta(days=1))))


def filter_series_since(
    df: DataFrame, series_col: str, series_id: str, date_col: str | None = None, start: date | None = None
) -> DataFrame:
    """Keep one series (exact match), optionally from a start date on."""
    out = df.where(F.col(series_col) == F.lit(series_id))
    if date_col is not None and start is not None:
        out = out.where(F.col(date_col) >= F.lit(start))
    return out
