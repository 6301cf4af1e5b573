"""Panels: several series aligned by day or month in one wide table.

Each branch is reduced to one row per key and period before it is joined, and the whole panel is
one lazy plan, so the branches scan in parallel. Every branch takes the same ``as_of``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.time import DEFAULT_AS_OF, date_text, day_start, timestamp_literal, today_of, trailing_days_window
from seriesmart.operators.filters import filter_pruned_range, filter_trailing_days
from seriesmart.operators.joins import ChainStep, join_series_chain
from seriesmart.operators.rollups import count_by_month, sum_by_day
from seriesmart.plans.chain import DAILY_TRANSACTIONS_SQL, TODAY_CHAIN_COUNT_SQL, blocks_monthly_totals, daily_transactions, today_chain_count
from seriesmart.plans.economy import (
    INFLATION_START,
    INFLATION_SERIES,
    MONTHLY_INFLATION_ALL_SERIES_SQL,
    monthly_inflation_all_series,
    monthly_inflation_levels,
)
from seriesmart.plans.market import (
    DAILY_PRICE_ALL_COINS_SQL,
    DAILY_PRICE_SQL,
    PRICE_SERIES,
    price_pairs_sql,
    daily_price,
    daily_price_all_coins,
    monthly_mean_price,
    price_pairs_of_latest,
    share_history,
    share_history_sql,
)
from seriesmart.sinks.schema import ColumnSpec
from seriesmart.sources.responses import decode_share_snapshot, with_document
from seriesmart.sources.tables import read_table, scan_ticker_bars

INDEX_TICKER = "^BRD500"
BAR_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]

# The snapshot panel declares all but its two right-hand date keys.
PANEL_WITH_SNAPSHOTS_COLUMNS = [
    ColumnSpec("date_", "string", "UTC day, as YYYY-MM-DD"),
    ColumnSpec("total_transactions", "bigint", "Sum of the transaction counts of the day's blocks"),
    ColumnSpec("timestamp", "string", "UTC day of the price"),
    ColumnSpec("price", "double", "The day's first price"),
    ColumnSpec("btc_dominance", "double", "Bitcoin market share today, in percent"),
    ColumnSpec("usdt_dominance", "double", "Tether market share today, in percent"),
    ColumnSpec("today_transaction", "bigint", "Second-chain transactions counted today"),
]


def _trailing_totals(blocks: DataFrame, as_of: datetime, with_month_bound: bool) -> DataFrame:
    cols = blocks.select("timestamp", "timestamp_month", "transaction_count")
    kept = filter_pruned_range(cols, "timestamp_month", "timestamp", as_of) if with_month_bound else \
        filter_trailing_days(cols, "timestamp", as_of)
    return sum_by_day(kept, "timestamp", "transaction_count", name="total_transactions")


def panel_with_index(blocks: DataFrame, responses: DataFrame, bars: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     ticker: str = INDEX_TICKER) -> DataFrame:
    """Trailing-year daily totals, every bitcoin price pair of the day and the index bar of the day.

    Totals join prices (inner, not deduplicated) and then the bars (left, gaps stay NULL).
    """
    totals = _trailing_totals(blocks, as_of, with_month_bound=False)
    prices = price_pairs_of_latest(responses, as_of).select(F.col("day").alias("price_day"), "price")
    index = scan_ticker_bars(bars, ticker, today_of(as_of)).select("bar_date", *BAR_COLUMNS)
    panel = join_series_chain(totals, [
        ChainStep(prices, "day", "price_day", "inner"),
        ChainStep(index, "day", "bar_date", "left"),
    ])
    return panel.select(date_text("day").alias("date_"), "total_transactions", "price", *BAR_COLUMNS)


def panel_with_index_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return panel_with_index(read_table(spark, root, "blocks"), read_table(spark, root, "api_responses"),
                            read_table(spark, root, "index_bars"))


PANEL_WITH_INDEX_SQL = f"""
WITH t AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, CAST(SUM(transaction_count) AS BIGINT) AS total_transactions
  FROM blocks
  WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-04-18 12:00:00+00' AND TIMESTAMPTZ '2025-04-18 12:00:00+00'
  GROUP BY 1
), pick AS (
  SELECT * FROM api_responses
  WHERE source = 'market_chart' AND series_id = 'bitcoin/usd' AND fetched_at <= TIMESTAMPTZ '2025-04-18 12:00:00+00'
  ORDER BY fetched_at DESC, response_id DESC LIMIT 1
), p AS ({price_pairs_sql("SELECT * FROM pick")}),
b AS (SELECT * FROM index_bars WHERE ticker = '^BRD500' AND bar_date >= DATE '2024-04-18' AND bar_date < DATE '2025-04-18')
SELECT CAST(t.day AS VARCHAR) AS date_, t.total_transactions, p.price, b.open, b.high, b.low, b.close, b.adj_close, b.volume
FROM t JOIN p ON t.day = p.day LEFT JOIN b ON t.day = b.bar_date
"""


def todays_shares(responses: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest global response fetched today at or before ``as_of``, whatever its status.

    At most one row (``date``, ``btc_dominance``, ``usdt_dominance``); evaluating it fails when that
    response's body is not valid JSON.
    """
    today = today_of(as_of)
    fetched_today = responses.where(
        (F.col("source") == "global")
        & (F.col("fetched_at") >= day_start(today))
        & (F.col("fetched_at") <= timestamp_literal(as_of))
    )
    newest = fetched_today.groupBy(F.lit(today.isoformat()).alias("date")).agg(
        F.max_by(F.struct("response_id", "body"), F.struct("fetched_at", "response_id")).alias("pick")
    ).select("date", "pick.response_id", "pick.body")
    parsed = with_document(newest)
    failure = F.raise_error(F.concat(F.lit("global response "), F.col("response_id").cast("string"),
                                     F.lit(" has an unparsable body")))
    checked = parsed.withColumn("document", F.when(F.col("document").isNull(), failure.cast("variant"))
                                .otherwise(F.col("document")))
    return decode_share_snapshot(checked).select("date", "btc_dominance", "usdt_dominance")


def panel_with_snapshots(blocks: DataFrame, responses: DataFrame, chain_txns: DataFrame,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily totals and first prices, with today's market shares and second-chain count on today's row."""
    totals = _trailing_totals(blocks, as_of, with_month_bound=True).select(
        date_text("day").alias("date_"), "total_transactions")
    panel = join_series_chain(totals, [
        ChainStep(daily_price(responses, as_of), "date_", "timestamp", "inner"),
        ChainStep(todays_shares(responses, as_of), "timestamp", "date", "left", broadcast=True),
        ChainStep(today_chain_count(chain_txns, as_of), "timestamp", "eth_date", "left", broadcast=True),
    ])
    return panel.select("date_", "total_transactions", "timestamp", "price", "date", "btc_dominance",
                        "usdt_dominance", "eth_date", "today_transaction")


def panel_with_snapshots_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return panel_with_snapshots(read_table(spark, root, "blocks"), read_table(spark, root, "api_responses"),
                                read_table(spark, root, "chain_txns"))


_PRUNED_TOTALS_SQL = """
  SELECT CAST(CAST(timezone('UTC', "timestamp") AS DATE) AS VARCHAR) AS date_,
         CAST(SUM(transaction_count) AS BIGINT) AS total_transactions
  FROM blocks
  WHERE timestamp_month >= DATE '2024-04-01'
    AND "timestamp" BETWEEN TIMESTAMPTZ '2024-04-18 12:00:00+00' AND TIMESTAMPTZ '2025-04-18 12:00:00+00'
  GROUP BY 1
"""

PANEL_WITH_SNAPSHOTS_SQL = f"""
WITH t AS ({_PRUNED_TOTALS_SQL}), pr AS ({DAILY_PRICE_SQL}),
g AS (
  SELECT * FROM api_responses
  WHERE source = 'global' AND fetched_at >= TIMESTAMPTZ '2025-04-18 00:00:00+00'
    AND fetched_at <= TIMESTAMPTZ '2025-04-18 12:00:00+00'
  ORDER BY fetched_at DESC, response_id DESC LIMIT 1
), s AS (
  SELECT '2025-04-18' AS date,
         TRY_CAST(json_extract_string(body, '$.data.market_cap_percentage.btc') AS DOUBLE) AS btc_dominance,
         TRY_CAST(json_extract_string(body, '$.data.market_cap_percentage.usdt') AS DOUBLE) AS usdt_dominance
  FROM g
), c AS ({TODAY_CHAIN_COUNT_SQL})
SELECT t.date_, t.total_transactions, pr."timestamp", pr.price, s.date, s.btc_dominance, s.usdt_dominance,
       c.eth_date, c.today_transaction
FROM t JOIN pr ON t.date_ = pr."timestamp" LEFT JOIN s ON pr."timestamp" = s.date LEFT JOIN c ON pr."timestamp" = c.eth_date
"""


def panel_with_share_history(blocks: DataFrame, responses: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily totals and first prices with each day's market shares from the share history."""
    totals = _trailing_totals(blocks, as_of, with_month_bound=True).select(
        date_text("day").alias("date_"), "total_transactions")
    first_day = trailing_days_window(as_of, 365)[0].date()
    recent = responses.where(F.col("fetched_at") >= day_start(first_day))
    shares = share_history(recent, as_of).select(
        date_text("date").alias("share_date"), "btc_dominance", "usdt_dominance")
    panel = join_series_chain(totals, [
        ChainStep(daily_price(responses, as_of), "date_", "timestamp", "inner"),
        ChainStep(shares, "date_", "share_date", "left"),
    ])
    return panel.select("date_", "total_transactions", "price", "btc_dominance", "usdt_dominance")


def panel_with_share_history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return panel_with_share_history(read_table(spark, root, "blocks"), read_table(spark, root, "api_responses"))


PANEL_WITH_SHARE_HISTORY_SQL = f"""
WITH t AS ({_PRUNED_TOTALS_SQL}), pr AS ({DAILY_PRICE_SQL}),
s AS ({share_history_sql("fetched_at <= TIMESTAMPTZ '2025-04-18 12:00:00+00'")})
SELECT t.date_, t.total_transactions, pr.price, s.btc_dominance, s.usdt_dominance
FROM t JOIN pr ON t.date_ = pr."timestamp" LEFT JOIN s ON t.date_ = CAST(s.date AS VARCHAR)
"""


def monthly_panel(observations: DataFrame, crimes: DataFrame, blocks: DataFrame, ticks: DataFrame,
                  as_of: datetime = DEFAULT_AS_OF, price_series: str = PRICE_SERIES) -> DataFrame:
    """Monthly inflation beside cleared incidents, block transactions and the mean bitcoin price."""
    inflation = monthly_inflation_levels(observations, as_of).select("month", F.col("value").alias("inflation"))
    # The inflation series starts here, so the scans of the other tables may too.
    start = day_start(INFLATION_START)
    crimes, ticks = crimes.where(F.col("clearance_date") >= start), ticks.where(F.col("ts") >= start)
    blocks = blocks.where(F.col("timestamp_month") >= F.lit(INFLATION_START))
    incidents = count_by_month(crimes.select("clearance_date", "unique_key"), "clearance_date", "unique_key",
                               name="total_crimes", period_name="crime_month")
    transactions = blocks_monthly_totals(blocks).select(F.col("month").alias("block_month"), "total_transactions")
    prices = monthly_mean_price(ticks.where(F.col("series_id") == F.lit(price_series))).select(
        F.col("month").alias("price_month"), "avg_price")
    panel = join_series_chain(inflation, [
        ChainStep(incidents, "month", "crime_month", "left"),
        ChainStep(transactions, "month", "block_month", "left"),
        ChainStep(prices, "month", "price_month", "left"),
    ])
    return panel.select("month", "inflation", "total_crimes", "total_transactions", "avg_price")


def monthly_panel_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return monthly_panel(read_table(spark, root, "econ_observations"), read_table(spark, root, "crimes"),
                         read_table(spark, root, "blocks"), read_table(spark, root, "price_ticks"))


def panel_all_coins(blocks: DataFrame, responses: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily block totals for the trailing months beside every coin pair's price of the same day."""
    totals = daily_transactions(blocks, as_of)
    prices = daily_price_all_coins(responses, as_of).select(
        "series_id", date_text("date").alias("price_date"), "price")
    panel = join_series_chain(totals, [ChainStep(prices, "date_", "price_date", "inner")])
    return panel.select("date_", "series_id", "total_transactions", "price")


def panel_all_coins_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return panel_all_coins(read_table(spark, root, "blocks"), read_table(spark, root, "api_responses"))


PANEL_ALL_COINS_SQL = f"""
WITH t AS ({DAILY_TRANSACTIONS_SQL}), p AS ({DAILY_PRICE_ALL_COINS_SQL})
SELECT t.date_, p.series_id, t.total_transactions, p.price
FROM t JOIN p ON t.date_ = CAST(p.date AS VARCHAR)
"""


def coins_with_index(responses: DataFrame, bars: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     ticker: str = INDEX_TICKER) -> DataFrame:
    """Every coin pair's daily price beside the index bar of the same day; gaps stay NULL."""
    prices = daily_price_all_coins(responses, as_of).select("series_id", "date", "price")
    index = bars.where(F.col("ticker") == F.lit(ticker)).select("bar_date", "close", "volume")
    panel = join_series_chain(prices, [ChainStep(index, "date", "bar_date", "left")])
    return panel.select("series_id", "date", "price", "close", "volume")


def coins_with_index_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return coins_with_index(read_table(spark, root, "api_responses"), read_table(spark, root, "index_bars"))


COINS_WITH_INDEX_SQL = f"""
WITH p AS ({DAILY_PRICE_ALL_COINS_SQL}), b AS (SELECT * FROM index_bars WHERE ticker = '^BRD500')
SELECT p.series_id, p.date, p.price, b.close, b.volume FROM p LEFT JOIN b ON p.date = b.bar_date
"""


def index_bars_trailing_year(bars: DataFrame, as_of: datetime = DEFAULT_AS_OF, ticker: str = INDEX_TICKER) -> DataFrame:
    """One ticker's bars for the 365 days before today (today excluded), all columns as stored."""
    return scan_ticker_bars(bars, ticker, today_of(as_of)).select(
        "ticker", "bar_date", "open", "high", "low", "close", "adj_close", "volume")


def index_bars_trailing_year_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return index_bars_trailing_year(read_table(spark, root, "index_bars"))


INDEX_BARS_TRAILING_YEAR_SQL = """
SELECT ticker, bar_date, open, high, low, close, adj_close, volume FROM index_bars
WHERE ticker = '^BRD500' AND bar_date >= DATE '2024-04-18' AND bar_date < DATE '2025-04-18'
"""


def dashboard_feed(blocks: DataFrame, responses: DataFrame, crimes: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The refreshed series in one long table for a dashboard: ``metric, grain, period, value``.

    Metrics: daily block transactions (trailing months), the daily bitcoin price, the monthly
    cleared-incident count and monthly inflation, the four series the core refresh maintains. Price
    and inflation come from each series' newest usable response, which is what the refreshed tables
    hold when a newer fetch failed, so a broken fetch never blanks the dashboard. A long layout lets
    the dashboard add series without schema changes.
    """
    transactions = daily_transactions(blocks, as_of).select(
        F.lit("block_transactions").alias("metric"), F.lit("day").alias("grain"),
        F.col("date_").cast("date").alias("period"), F.col("total_transactions").cast("double").alias("value"))
    prices = daily_price_all_coins(responses, as_of).where(F.col("series_id") == F.lit(PRICE_SERIES)).select(
        F.lit("bitcoin_price").alias("metric"), F.lit("day").alias("grain"),
        F.col("date").alias("period"), F.col("price").alias("value"))
    incidents = count_by_month(crimes.select("clearance_date", "unique_key"), "clearance_date", "unique_key",
                               name="total_crimes").where(F.col("month").isNotNull()).select(
        F.lit("cleared_incidents").alias("metric"), F.lit("month").alias("grain"),
        F.col("month").alias("period"), F.col("total_crimes").cast("double").alias("value"))
    inflation = monthly_inflation_all_series(responses, as_of).where(
        F.col("series_id") == F.lit(INFLATION_SERIES)).select(
        F.lit("inflation_yoy").alias("metric"), F.lit("month").alias("grain"),
        F.col("date").try_cast("date").alias("period"), F.col("value"))
    return transactions.unionByName(prices).unionByName(incidents).unionByName(inflation)


def dashboard_feed_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_feed(read_table(spark, root, "blocks"), read_table(spark, root, "api_responses"),
                          read_table(spark, root, "crimes"))


MONTHLY_PANEL_SQL = """
WITH lv AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month,
         AVG(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(trim(value) AS DOUBLE) END) AS level
  FROM (SELECT DISTINCT series_id, obs_date, realtime_start, value FROM econ_observations
        WHERE series_id = 'CPI_URBAN_ALL' AND realtime_start <= DATE '2025-04-18' AND realtime_end >= DATE '2025-04-18')
  GROUP BY 1
), inf AS (
  SELECT a.month, CASE WHEN b.level <> 0 THEN 100.0 * (a.level / b.level - 1) END AS inflation
  FROM lv a LEFT JOIN lv b ON b.month = a.month - INTERVAL 12 MONTH
  WHERE a.month >= DATE '2023-01-01'
), cr AS (
  SELECT CAST(date_trunc('month', timezone('UTC', clearance_date)) AS DATE) AS month, COUNT(unique_key) AS total_crimes
  FROM crimes GROUP BY 1
), bl AS (
  SELECT timestamp_month AS month, CAST(SUM(transaction_count) AS BIGINT) AS total_transactions FROM blocks GROUP BY 1
), fd AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, price,
         ROW_NUMBER() OVER (PARTITION BY CAST(timezone('UTC', ts) AS DATE) ORDER BY ts, tick_id) AS rn
  FROM price_ticks WHERE series_id = 'bitcoin/usd'
), pm AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, AVG(price) AS avg_price FROM fd WHERE rn = 1 GROUP BY 1
)
SELECT inf.month, inf.inflation, cr.total_crimes, bl.total_transactions, pm.avg_price
FROM inf LEFT JOIN cr ON inf.month = cr.month LEFT JOIN bl ON inf.month = bl.month LEFT JOIN pm ON inf.month = pm.month
"""


DASHBOARD_FEED_SQL = f"""
SELECT 'block_transactions' AS metric, 'day' AS grain, CAST(date_ AS DATE) AS period,
       CAST(total_transactions AS DOUBLE) AS value
FROM ({DAILY_TRANSACTIONS_SQL})
UNION ALL
SELECT 'bitcoin_price', 'day', date, price FROM ({DAILY_PRICE_ALL_COINS_SQL}) WHERE series_id = 'bitcoin/usd'
UNION ALL
SELECT 'cleared_incidents', 'month', CAST(date_trunc('month', timezone('UTC', clearance_date)) AS DATE),
       CAST(COUNT(unique_key) AS DOUBLE)
FROM crimes WHERE clearance_date IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'inflation_yoy', 'month', TRY_CAST(date AS DATE), value FROM ({MONTHLY_INFLATION_ALL_SERIES_SQL})
WHERE series_id = 'CPI_URBAN_ALL'
"""
