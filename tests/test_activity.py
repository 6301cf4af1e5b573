"""Address activity, daily bars and the audit history on rows made up for the test."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from seriesmart.functions.time import utc_date
from seriesmart.plans import senders as senders_plan
from seriesmart.plans.activity import address_activity, coin_daily_bars, refresh_audit_history
from seriesmart.sources import read_table


def _at(hour, day=1):
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


def _utc(value):
    return value.astimezone(timezone.utc)


def test_address_activity(spark):
    rows = [("t1", "0xA", "0xb", 2.0, 1, _at(1)), ("t1", "0xA", "0xb", 2.0, 1, _at(1)), ("t2", "0xa", None, 5.0, None, _at(3)),
            ("t3", "0xb", "0xB", 7.0, 1, _at(2)), ("t4", "0xb", "0xa", 9.0, 0, _at(4))]
    frame = spark.createDataFrame(rows, "tx_hash STRING, from_address STRING, to_address STRING, value DOUBLE, "
                                        "receipt_status BIGINT, block_timestamp TIMESTAMP")
    found = {row.address: (*row[1:5], _utc(row.first_seen), _utc(row.last_seen)) for row in address_activity(frame).collect()}
    assert found == {"0xa": (2, 1, 7.0, 0.0, _at(1), _at(4)), "0xb": (2, 2, 7.0, 9.0, _at(1), _at(4))}


def test_coin_daily_bars(spark):
    rows = [(5, "x", _at(9), 3.0, 1.0), (2, "x", _at(9), 3.0, 4.0), (3, "x", _at(9), 8.0, None), (4, "x", _at(12), 1.0, 2.0),
            (6, "x", _at(12), 5.0, None), (7, "x", _at(13), None, 9.0), (8, "x", _at(1, 2), 6.0, None)]
    frame = spark.createDataFrame(rows, "tick_id BIGINT, series_id STRING, ts TIMESTAMP, price DOUBLE, volume DOUBLE")
    assert sorted(map(tuple, coin_daily_bars(frame).collect())) == [
        ("x", date(2024, 1, 1), 3.0, 8.0, 1.0, 5.0, 6.0, 4), ("x", date(2024, 1, 2), 6.0, 6.0, 6.0, 6.0, None, 1)]


def test_refresh_audit_history(spark):
    rows = [("a", "ok", 10, _at(1)), ("a", "failed", None, _at(2)), ("a", "ok", 0, _at(3)), ("a", "ok", 0, _at(3)),
            ("a", "ok", 4, _at(4)), ("b", "ok", 1, _at(2))]
    frame = spark.createDataFrame(rows, "job STRING, status STRING, rows_loaded BIGINT, finished_at TIMESTAMP")
    found = sorted((r.job, _utc(r.finished_at).hour, r.previous_rows, r.rows_change) for r in refresh_audit_history(frame).collect())
    assert found == [("a", 1, None, None), ("a", 2, 10, None), ("a", 3, 10, -10), ("a", 4, 0, 4), ("b", 2, None, None)]


def test_trailing_senders_stay_within_the_error_of_their_summaries(spark, sf001):
    txns = read_table(spark, sf001, "chain_txns")
    rows = txns.select(utc_date("block_timestamp").alias("day"), F.lower("from_address").alias("sender")).distinct().collect()
    senders = {}
    for row in rows:
        senders.setdefault(row.day, set()).add(row.sender)
    summaries = senders_plan.daily_sender_summaries(txns).cache()
    got = senders_plan.trailing_senders(summaries).collect()
    first, last = min(senders), max(senders)
    assert sorted(r.day for r in got) == [first + timedelta(n) for n in range((last - first).days + 1)]
    for name, days in senders_plan.TRAILING_SPANS.items():
        errors = []
        for row in got:
            exact = len(set().union(*(senders.get(row.day - timedelta(n), set()) for n in range(days))))
            errors.append(abs(row[name] - exact) / max(exact, 1))
        assert max(errors) <= 0.15 and sorted(errors)[int(0.95 * len(errors))] <= 0.05
    start, end = first + timedelta(100), first + timedelta(222)
    exact = len(set().union(*(s for day, s in senders.items() if start <= day <= end)))
    assert abs(senders_plan.senders_between(summaries, start, end).first().senders / exact - 1) < 0.05
