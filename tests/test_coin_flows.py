"""Traces and gains against versions that follow every transaction in order."""

import re
from collections import deque
from math import isclose

import pytest

from seriesmart.plans.coin_flows import fund_trace, realized_gains
from seriesmart.plans.point_in_time import priced_transactions
from seriesmart.sources import read_table
from tests.helpers import data_root, utc

FOLDERS = ["sf0.01", "odd"]


def traced_in_order(rows, start):
    """Transactions in order of time; those of one moment see only what was reached before it."""
    since, found = {}, {}
    moments = {}
    for row in rows:
        moments.setdefault(row.ts, []).append(row)
    for ts in sorted(moments):
        traced = [row for row in moments[ts] if (row.sender == start or row.sender in since) and row.receiver != start]
        for row in traced:
            first, count, value = found.get(row.receiver, (ts, 0, 0.0))
            found[row.receiver] = first, count + 1, value + row.value
        for row in traced:
            since.setdefault(row.receiver, ts)
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_funds_are_traced_over_any_number_of_steps(spark, scratch, folder):
    txns = read_table(spark, f"{data_root()}/{folder}", "chain_txns")
    rows = {r.tx_hash: r for r in txns.selectExpr(
        "tx_hash", "lower(from_address) AS sender", "lower(to_address) AS receiver", "block_timestamp AS ts", "value",
        "receipt_status AS status").collect() if r.value > 0 and r.status != 0 and r.receiver is not None}.values()
    sums = {}
    for row in rows:
        sums[row.sender] = sums.get(row.sender, 0.0) + row.value
    start = min(sums, key=lambda address: (-sums[address], address))
    expected = traced_in_order(rows, start)
    got = {r.address: tuple(r)[1:] for r in fund_trace(txns, scratch).collect()}
    assert got.keys() == expected.keys() and len(got) > 5
    for address, (ts, count, value) in expected.items():
        assert got[address][:2] == (ts, count) and isclose(got[address][2], value, rel_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_gains_equal_a_queue_of_lots(spark, folder):
    root = f"{data_root()}/{folder}"
    txns, ticks = read_table(spark, root, "chain_txns"), read_table(spark, root, "price_ticks")
    lots, totals = {}, {}
    rows = [r for r in priced_transactions(txns, ticks).collect() if r.value > 0 and r.price is not None]
    for row in sorted(rows, key=lambda r: (r.ts, r.tx_hash)):
        sender, receiver = row.from_address.lower(), row.to_address and row.to_address.lower()
        if sender == receiver:
            continue
        total, held, wanted = totals.setdefault(sender, [0.0, 0.0, 0.0]), lots.setdefault(sender, deque()), row.value
        while wanted > 0 and held:
            coins, cost = held.popleft()
            used = min(coins, wanted)
            if coins > used:
                held.appendleft((coins - used, cost))
            wanted -= used
            for place, amount in enumerate((used, used * cost, used * row.price)):
                total[place] += amount
        if receiver is not None:
            lots.setdefault(receiver, deque()).append((row.value, row.price))
    got = {r.address: tuple(r)[1:] for r in realized_gains(txns, ticks).collect()}
    assert got.keys() == totals.keys() and any(total[0] > 0 for total in totals.values())
    for address, total in totals.items():
        assert all(isclose(a, b, rel_tol=1e-6, abs_tol=1e-5) for a, b in zip(got[address], total)), (address, got[address], total)


def test_gains_with_copies_empty_transfers_and_equal_times(spark):
    """Transactions and ticks made up for the test."""
    ticks = spark.createDataFrame(
        [(1, "ethereum/usd", utc(2024, 1, 1), 10.0), (2, "ethereum/usd", utc(2024, 1, 1, 1), 20.0)],
        "tick_id BIGINT, series_id STRING, ts TIMESTAMP, price DOUBLE")
    noon = utc(2024, 1, 2, 12)
    rows = [
        ("h0", "z", "a", utc(2023, 12, 31), 50.0, 1),  # before the first price
        ("h1", "Z", "A", utc(2024, 1, 1, 0, 10), 1.0, None),
        ("h1", "Z", "A", utc(2024, 1, 1, 0, 10), 1.0, None),
        ("h3", "a", "b", noon, 4.0, 1),
        ("h2", "c", "a", noon, 3.0, 1),
        ("h4", "d", "a", noon, 0.0, 1),
        ("h5", "e", "a", noon, 9.0, 0),
        ("h6", "a", "A", noon, 7.0, 1),
        ("h7", "f", None, noon, 2.0, 1),
    ]
    txns = spark.createDataFrame(
        rows, "tx_hash STRING, from_address STRING, to_address STRING, block_timestamp TIMESTAMP, value DOUBLE, receipt_status BIGINT")
    got = {r.address: tuple(r)[1:] for r in realized_gains(txns, ticks).collect()}
    assert got == {"a": (4.0, 70.0, 80.0), "z": (0.0, 0.0, 0.0), "c": (0.0, 0.0, 0.0), "f": (0.0, 0.0, 0.0)}


def test_gains_shuffle_whole_transactions_once(spark, sf001):
    frame = realized_gains(read_table(spark, sf001, "chain_txns"), read_table(spark, sf001, "price_ticks"))
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "GreaterThan(value,0.0)" in plan
    assert len(re.findall(r"[-*] Exchange hashpartitioning\(tx_hash", plan)) == 1
