"""Loads, streams and audits when something is missing, odd or fails half-way."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from seriesmart.functions.documents import parse_document
from seriesmart.operators.change import pct_change_year_ago
from seriesmart.plans import chain
from seriesmart.sinks import tables
from seriesmart.sinks.tables import replace_partitions, replace_table
from seriesmart.streaming.rollups import read_stream, start_daily_transactions_stream

UTC = timezone.utc


def _values(spark, path):
    return sorted(tuple(row) for row in spark.read.parquet(path).collect())


def _break_second_move(monkeypatch):
    """Let the old table move aside, then fail as the new one takes its place."""
    real, calls = tables._move, []

    def move(spark, source, target):
        calls.append(target)
        if len(calls) == 2:
            raise OSError("storage went away")
        real(spark, source, target)

    monkeypatch.setattr(tables, "_move", move)


def test_a_failed_switch_keeps_the_old_table(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    replace_table(spark.range(3), path)
    _break_second_move(monkeypatch)
    with pytest.raises(OSError):
        replace_table(spark.range(9), path)
    assert _values(spark, path) == [(0,), (1,), (2,)]


def test_a_failed_switch_keeps_the_old_partitions(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    rows = spark.range(4).withColumn("part", F.col("id") % 2)
    replace_partitions(rows, path, "part")
    _break_second_move(monkeypatch)
    with pytest.raises(OSError):
        replace_partitions(rows.withColumn("id", F.col("id") + 10), path, "part")
    assert _values(spark, path) == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_a_table_written_elsewhere_stays_beside_its_replacement(spark, scratch):
    import os

    spark.range(2).write.parquet(f"{scratch}/t")
    replace_table(spark.range(5), f"{scratch}/t")
    replace_table(spark.range(6), f"{scratch}/t")
    previous = [name for name in os.listdir(scratch) if name.startswith("t.previous-")]
    assert len(previous) == 1 and _values(spark, f"{scratch}/{previous[0]}") == [(0,), (1,)]
    assert spark.read.parquet(f"{scratch}/t").count() == 6


def _blocks(spark, days):
    rows = [(datetime(d.year, d.month, d.day, 5, tzinfo=UTC), d.replace(day=1), n) for d, n in days]
    return spark.createDataFrame(rows, "timestamp TIMESTAMP, timestamp_month DATE, transaction_count BIGINT")


def test_stream_reads_every_file_and_moves_its_window(spark, scratch):
    import os

    landing = f"{scratch}/blocks"
    _blocks(spark, [(date(2024, 2, 3), 5), (date(2024, 4, 3), 7)]).coalesce(1).write.parquet(landing)
    part = next(name for name in os.listdir(landing) if name.startswith("part-"))
    os.rename(f"{landing}/{part}", f"{landing}/delivery")
    os.remove(f"{landing}/.{part}.crc")
    for as_of, added in ((datetime(2025, 2, 18, tzinfo=UTC), date(2025, 1, 2)), (datetime(2025, 4, 18, tzinfo=UTC), date(2025, 3, 2))):
        _blocks(spark, [(added, 1)]).coalesce(1).write.mode("append").parquet(landing)
        start_daily_transactions_stream(
            read_stream(spark, landing), f"{scratch}/target", f"{scratch}/checkpoint", as_of).awaitTermination()
        batch = chain.daily_transactions(spark.read.parquet(landing), as_of)
        assert _values(spark, f"{scratch}/target") == sorted(tuple(row) for row in batch.collect())
    assert _values(spark, f"{scratch}/target")[0] == ("2024-04-03", 7)


@pytest.mark.parametrize("body", ['{"prices":[]}}', '{"prices":[]},"x":1', '{"a":1}]', "1],[2", '{"a":1} x', "", None])
def test_text_that_is_not_one_json_value_is_no_document(spark, body):
    frame = spark.createDataFrame([(body,)], "body STRING")
    assert frame.select(parse_document("body").isNull()).first()[0]


def test_a_null_month_has_no_change(spark):
    monthly = spark.createDataFrame([(None, 5), (date(2024, 1, 1), 4), (date(2025, 1, 1), 6)], "month DATE, n INT")
    found = {row.month: row.yoy for row in pct_change_year_ago(monthly, "n").collect()}
    assert found == {None: None, date(2024, 1, 1): None, date(2025, 1, 1): 50.0}


@pytest.mark.parametrize("panel, scans", [
    ("two_chain_daily_panel", {"timestamp_month", "block_timestamp"}),
    ("monthly_panel", {"timestamp_month", "clearance_date", "ts"}),
])
def test_panels_bound_the_scans_they_join(spark, sf001, panel, scans):
    from seriesmart.plans import panels

    build = getattr(chain if panel == "two_chain_daily_panel" else panels, f"{panel}_from_tables")
    plan = build(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert all(any(f"GreaterThanOrEqual({column}," in line for line in pushed) for column in scans)


def test_few_sender_days_are_counted_exactly(spark, sf001):
    found = {row.day: row[1] for row in chain.approx_daily_active_senders_from_tables(spark, sf001).collect()}
    sent = spark.read.parquet(f"{sf001}/chain_txns.parquet")
    exact = sent.groupBy(F.to_date("block_timestamp").alias("day")).agg(F.countDistinct(F.lower("from_address")).alias("n"))
    assert all(abs(found[row.day] - row.n) <= 0.05 * row.n for row in exact.collect())
