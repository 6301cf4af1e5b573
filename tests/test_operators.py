"""Time filters, rollups, keyed picks, year-on-year change and joins on small hand-made rows."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.helpers import utc
from seriesmart.operators import (
    count_by_month,
    filter_current_day,
    filter_pruned_range,
    filter_trailing_days,
    filter_trailing_months,
    first_per_key,
    latest_per_key,
    pct_change_year_ago,
    resample_monthly,
    sum_by_day,
)
from seriesmart.plans.chain import daily_transactions

AS_OF = utc(2025, 4, 18, 12)

BLOCK_ROWS = [
    (utc(2024, 3, 31, 23, 59, 59), 1), (utc(2024, 4, 1), 2), (utc(2024, 4, 18, 11, 59, 59), 4),
    (utc(2024, 4, 18, 12), 8), (utc(2025, 4, 18, 12), 16), (utc(2025, 4, 18, 12, 0, 1), 32),
    (utc(2025, 4, 19), 64), (None, 128),
]


def blocks(spark, rows=BLOCK_ROWS):
    frame = spark.createDataFrame(rows, "timestamp timestamp, transaction_count bigint")
    return frame.withColumn("timestamp_month", F.trunc(F.to_date("timestamp"), "month"))


def total(frame):
    return frame.agg(F.sum("transaction_count")).first()[0]


def test_time_filters_keep_the_documented_rows(spark):
    b = blocks(spark)
    assert total(filter_trailing_months(b, "timestamp_month", AS_OF)) == 126
    assert total(filter_trailing_days(b, "timestamp", AS_OF)) == 24
    assert total(filter_pruned_range(b, "timestamp_month", "timestamp", AS_OF)) == 24
    assert total(filter_current_day(b, "timestamp", AS_OF)) == 48


def test_trailing_months_row_counts_snap_to_month_starts(spark):
    start = date(2024, 1, 1)
    for run_day, expected in [(date(2025, 4, 18), 383), (date(2025, 4, 23), 388), (date(2025, 4, 28), 393),
                              (date(2025, 4, 30), 395), (date(2025, 5, 6), 371)]:
        days = (run_day - start).days + 1
        rows = [(utc(d.year, d.month, d.day, 6), 1) for d in (start + timedelta(n) for n in range(days))]
        as_of = utc(run_day.year, run_day.month, run_day.day, 12)
        assert daily_transactions(blocks(spark, rows), as_of).count() == expected


def test_sum_by_day_keeps_all_null_days_as_null(spark):
    frame = spark.createDataFrame([(utc(2024, 1, 1, 1), None), (utc(2024, 1, 1, 2), None), (utc(2024, 1, 2), 3)],
                                  "timestamp timestamp, transaction_count bigint")
    got = dict(sum_by_day(frame, "timestamp", "transaction_count").collect())
    assert got == {date(2024, 1, 1): None, date(2024, 1, 2): 3}


def test_count_by_month_counts_keys_and_groups_null_dates(spark):
    frame = spark.createDataFrame(
        [(1, utc(2024, 1, 31, 23, 59, 59)), (1, utc(2024, 1, 1)), (None, utc(2024, 2, 29)), (3, None)],
        "unique_key bigint, clearance_date timestamp")
    got = {tuple(r) for r in count_by_month(frame, "clearance_date", "unique_key", name="n").collect()}
    assert got == {(None, 1), (date(2024, 1, 1), 2), (date(2024, 2, 1), 0)}


def test_year_on_year_uses_the_exact_month_and_never_divides_by_zero(spark):
    levels = spark.createDataFrame(
        [(date(2022, 1, 1), 90.0), (date(2022, 1, 20), 110.0), (date(2022, 3, 1), 0.0), (date(2023, 1, 1), 125.0),
         (date(2023, 2, 1), 130.0), (date(2023, 3, 1), 5.0)], "date date, value double")
    monthly = resample_monthly(levels, "date", "value")
    got = {r.month: r.yoy for r in pct_change_year_ago(monthly, "value").collect() if r.month >= date(2023, 1, 1)}
    assert got == {date(2023, 1, 1): 25.0, date(2023, 2, 1): None, date(2023, 3, 1): None}


def test_keyed_picks_are_deterministic_under_a_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(2000)] + [("cold", 5, "a"), ("cold", 3, "b")]
    frame = spark.createDataFrame(rows, "k string, pos int, v string").repartition(7)
    assert {tuple(r) for r in first_per_key(frame, ["k"], ["pos"]).collect()} == {("hot", 0, "v0"), ("cold", 3, "b")}
    assert {tuple(r) for r in latest_per_key(frame, ["k"], ["pos"]).collect()} == {("hot", 1999, "v1999"),
                                                                                  ("cold", 5, "a")}
