"""Date-aligned panels on a small hand-made day layout."""

import pytest

from tests.helpers import utc
from seriesmart.plans import chain, panels

AS_OF = utc(2025, 4, 18, 12)
DAY_MS = 86_400_000
APR17 = 1744848000000


@pytest.fixture()
def tables(spark):
    blocks = spark.createDataFrame(
        [(utc(2025, 4, d, 6), utc(2025, 4, 1).date(), 10 * d) for d in (16, 17, 18)],
        "timestamp timestamp, timestamp_month date, transaction_count bigint")
    # Responses made up for the test.
    responses = spark.createDataFrame([
        (1, "market_chart", "bitcoin/usd", "e", utc(2025, 4, 18, 10), 200,
         f'{{"prices":[[{APR17},1.0],[{APR17 + DAY_MS},2.0],[{APR17 + DAY_MS + 3600000},3.0]]}}'),
        (2, "global", "global", "e", utc(2025, 4, 18, 9), 200, '{"data":{"market_cap_percentage":{"btc":60,"usdt":4}}}'),
    ], "response_id bigint, source string, series_id string, endpoint string, fetched_at timestamp, status int, body string")
    bars = spark.createDataFrame([("^BRD500", utc(2025, 4, 17).date(), 1.0, 2.0, 0.5, 1.5, 1.5, 100)],
                                 "ticker string, bar_date date, open double, high double, low double, close double, "
                                 "adj_close double, volume bigint")
    txns = spark.createDataFrame([(utc(2025, 4, 17, 1), 0)], "block_timestamp timestamp, transaction_index bigint")
    return blocks, responses, bars, txns


def test_panel_with_index_keeps_every_price_pair(tables):
    blocks, responses, bars, _ = tables
    got = sorted((r.date_, r.price, r.close) for r in panels.panel_with_index(blocks, responses, bars, AS_OF).collect())
    assert got == [("2025-04-17", 1.0, 1.5), ("2025-04-18", 2.0, None), ("2025-04-18", 3.0, None)]


def test_panel_with_snapshots_puts_shares_on_today_only(tables):
    blocks, responses, _, txns = tables
    rows = sorted(panels.panel_with_snapshots(blocks, responses, txns, AS_OF).collect())
    assert [(r.date_, r.price, r.btc_dominance, r.usdt_dominance, r.today_transaction) for r in rows] == [
        ("2025-04-17", 1.0, None, None, None), ("2025-04-18", 2.0, 60.0, 4.0, None)]


def test_panel_two_chains_leaves_today_null_without_rows(tables):
    blocks, _, _, txns = tables
    rows = sorted(chain.panel_two_chains(blocks, txns, AS_OF).collect())
    assert [(r.date_, r.eth_date, r.today_transaction) for r in rows] == [
        ("2025-04-16", None, None), ("2025-04-17", None, None), ("2025-04-18", None, None)]
