"""Lookups of what was known at a moment, compared with SQL over the tables."""

import math

import pytest

from seriesmart.plans import activity, point_in_time
from tests.helpers import data_root, duck_for

CHAIN_VALUE_SQL = """
WITH t AS (SELECT DISTINCT tx_hash, value, block_timestamp AS ts FROM chain_txns WHERE receipt_status IS DISTINCT FROM 0),
     q AS (SELECT ts, arg_max(price, tick_id) AS price FROM price_ticks
           WHERE series_id = 'ethereum/usd' AND price IS NOT NULL GROUP BY ts)
SELECT CAST(t.ts AS DATE), count(*), sum(value), sum(value * price), count(*) - count(price)
FROM t ASOF LEFT JOIN q ON t.ts >= q.ts GROUP BY 1 ORDER BY 1"""

PANEL_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2024-04-18', DATE '2025-04-18', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day,
  (SELECT sum(transaction_count) FROM blocks WHERE CAST(timestamp AS DATE) = day - 1 AND CAST(loaded_at AS DATE) < day),
  (SELECT arg_max(price, (ts, tick_id)) FROM price_ticks
   WHERE series_id = 'bitcoin/usd' AND price IS NOT NULL AND CAST(ts AS DATE) < day),
  (SELECT arg_max(close, bar_date) FROM index_bars WHERE ticker = '^BRD500' AND close IS NOT NULL AND bar_date < day),
  (SELECT max(obs_date) FROM econ_observations WHERE series_id = 'CPI_URBAN_ALL' AND isfinite(try_cast(trim(value) AS DOUBLE))
   AND realtime_start < day AND realtime_end >= day - 1),
  (SELECT arg_max(try_cast(trim(value) AS DOUBLE), (obs_date, realtime_start)) FROM econ_observations
   WHERE series_id = 'CPI_URBAN_ALL' AND isfinite(try_cast(trim(value) AS DOUBLE))
   AND realtime_start < day AND realtime_end >= day - 1)
FROM d ORDER BY 1"""

COHORTS_SQL = """
SELECT CAST(date_trunc('month', timestamp) AS DATE), primary_type, count(*), count(clearance_date),
       count(clearance_date) / count(*), median((epoch_us(clearance_date) - epoch_us(timestamp)) / 86400000000)
FROM (SELECT DISTINCT * FROM crimes) GROUP BY 1, 2 ORDER BY 1, 2"""

CASES = {
    "value": (point_in_time.chain_value_usd_daily_from_tables, CHAIN_VALUE_SQL),
    "panel": (point_in_time.point_in_time_panel_from_tables, PANEL_SQL),
    "cohorts": (activity.incident_clearance_cohorts_from_tables, COHORTS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES)
def test_same_rows_as_sql(spark, case, tables):
    report, sql = CASES[case]
    root = f"{data_root()}/{tables}"
    found, expected = sorted(map(tuple, report(spark, root).collect())), duck_for(root).execute(sql).fetchall()
    assert len(found) == len(expected) > 0
    for left, right in zip(found, expected):
        for a, b in zip(left, right):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and b is not None else a == b


def test_correlation_over_common_dates(spark):
    coins = spark.sql("""SELECT id AS tick_id, 'c' AS series_id, timestamp_seconds(86400 * day) AS ts, price, 1D AS volume
        FROM VALUES (1, 0, 1D), (2, 1, 9D), (3, 2, 2D), (4, 3, 6D), (5, 4, 3D) AS t(id, day, price)""")
    bars = spark.sql("""SELECT ticker, date_from_unix_date(day) AS bar_date, close
        FROM VALUES ('up', 0, 5D), ('up', 2, 10D), ('up', 2, 10D), ('up', 3, 30D), ('up', 4, 15D),
                    ('flat', 0, 1D), ('flat', 2, 1D), ('flat', 3, 1D), ('short', 0, 1D), ('short', 2, 3D) AS t(ticker, day, close)""")
    found = {row.ticker: (row.returns, row.correlation) for row in activity.coin_ticker_correlation(coins, bars).collect()}
    assert found.keys() == {"up", "flat"} and found["flat"] == (2, None)
    assert found["up"][0] == 3 and math.isclose(found["up"][1], 1.0)
