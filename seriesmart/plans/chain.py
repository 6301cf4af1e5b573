"""Block and transaction series of the two chains.

``blocks`` holds one row per delivered block of the first chain (late and repeated deliveries
included); ``chain_txns`` one row per delivered transaction of the second chain. Daily and monthly
rollups aggregate map-side before the shuffle, so the congestion day or a hot contract never loads a
single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.time import DEFAULT_AS_OF, date_text, day_start, today_of, trailing_month_bound, utc_date
from seriesmart.operators.approx import approx_distinct_by_period
from seriesmart.operators.change import pct_change_year_ago
from seriesmart.operators.dedup import first_per_key
from seriesmart.operators.filters import filter_current_day, filter_trailing_days, filter_trailing_months
from seriesmart.operators.joins import join_on_date
from seriesmart.operators.rollups import count_by_day, sum_by_day
from seriesmart.sinks.schema import ColumnSpec
from seriesmart.sources.tables import read_table

TRAILING_MONTHS = 12
"""Months before the current one that the daily totals cover."""

DAILY_TRANSACTIONS_COLUMNS = [
    ColumnSpec("date_", "string", "UTC day of the blocks, as YYYY-MM-DD"),
    ColumnSpec("total_transactions", "bigint", "Sum of the transaction counts of the day's blocks"),
]

PANEL_TWO_CHAINS_COLUMNS = [
    ColumnSpec("date_", "string", "UTC day of the blocks, as YYYY-MM-DD"),
    ColumnSpec("total_transactions", "bigint", "Sum of the transaction counts of the day's blocks"),
    ColumnSpec("eth_date", "string", "Today, on today's row only"),
    ColumnSpec("today_transaction", "bigint", "Second-chain transactions counted today"),
]


# ---------------------------------------------------------------- blocks


def daily_transactions(blocks: DataFrame, as_of: datetime = DEFAULT_AS_OF, months: int = TRAILING_MONTHS) -> DataFrame:
    """Daily transaction totals for the current month and the ``months`` before it.

    The month bound has no upper end, so days after ``as_of`` are kept. Every delivery counts.
    """
    kept = filter_trailing_months(blocks.select("timestamp", "timestamp_month", "transaction_count"),
                                  "timestamp_month", as_of, months)
    daily = sum_by_day(kept, "timestamp", "transaction_count", name="total_transactions")
    return daily.select(date_text("day").alias("date_"), "total_transactions")


def daily_transactions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return daily_transactions(read_table(spark, root, "blocks"))


DAILY_TRANSACTIONS_SQL = """
SELECT CAST(CAST(timezone('UTC', "timestamp") AS DATE) AS VARCHAR) AS date_,
       CAST(SUM(transaction_count) AS BIGINT) AS total_transactions
FROM blocks
WHERE timestamp_month >= DATE '2024-04-01'
GROUP BY 1
"""


def daily_transactions_trailing_days(blocks: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Daily totals over exactly ``[as_of - days, as_of]``, sorted by day; both end days are partial."""
    kept = filter_trailing_days(blocks.select("timestamp", "transaction_count"), "timestamp", as_of, days)
    daily = sum_by_day(kept, "timestamp", "transaction_count", name="total_transactions", period_name="date_")
    return daily.orderBy("date_")


def daily_transactions_trailing_days_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return daily_transactions_trailing_days(read_table(spark, root, "blocks"))


DAILY_TRANSACTIONS_TRAILING_DAYS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date_,
       CAST(SUM(transaction_count) AS BIGINT) AS total_transactions
FROM blocks
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-04-18 12:00:00+00' AND TIMESTAMPTZ '2025-04-18 12:00:00+00'
GROUP BY 1
ORDER BY 1
"""


def blocks_daily_totals(blocks: DataFrame) -> DataFrame:
    """Per UTC day over all history: delivered blocks and the sum of their transaction counts."""
    return blocks.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("transaction_count").alias("total_transactions")
    )


def blocks_daily_totals_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return blocks_daily_totals(read_table(spark, root, "blocks"))


BLOCKS_DAILY_TOTALS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       COUNT(*) AS blocks,
       CAST(SUM(transaction_count) AS BIGINT) AS total_transactions
FROM blocks
GROUP BY 1
"""


def blocks_monthly_totals(blocks: DataFrame) -> DataFrame:
    """Per stored block month: delivered blocks and the sum of their transaction counts."""
    return blocks.groupBy(F.col("timestamp_month").alias("month")).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("transaction_count").alias("total_transactions")
    ).select("month", "blocks", "total_transactions")


def blocks_monthly_totals_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return blocks_monthly_totals(read_table(spark, root, "blocks"))


BLOCKS_MONTHLY_TOTALS_SQL = """
SELECT timestamp_month AS month, COUNT(*) AS blocks, CAST(SUM(transaction_count) AS BIGINT) AS total_transactions
FROM blocks
GROUP BY 1
"""


def transactions_yoy_change(blocks: DataFrame) -> DataFrame:
    """Monthly transaction sums with their percent change from the same month a year earlier."""
    monthly = blocks_monthly_totals(blocks).select("month", "total_transactions")
    return pct_change_year_ago(monthly, "total_transactions")


def transactions_yoy_change_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return transactions_yoy_change(read_table(spark, root, "blocks"))


TRANSACTIONS_YOY_CHANGE_SQL = """
WITH m AS (
  SELECT timestamp_month AS month, CAST(SUM(transaction_count) AS BIGINT) AS total_transactions
  FROM blocks GROUP BY 1
)
SELECT a.month, a.total_transactions,
       CASE WHEN b.total_transactions <> 0
            THEN 100.0 * (CAST(a.total_transactions AS DOUBLE) / b.total_transactions - 1) END AS yoy
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 12 MONTH
"""


def blocks_dedup(blocks: DataFrame) -> DataFrame:
    """One row per block hash: the earliest delivery by ``loaded_at``, all columns as stored."""
    return first_per_key(blocks, ["block_hash"], ["loaded_at"])


def blocks_dedup_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return blocks_dedup(read_table(spark, root, "blocks"))


BLOCKS_DEDUP_SQL = """
SELECT block_hash, block_number, "timestamp", timestamp_month, transaction_count, size, miner_tag, loaded_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY block_hash ORDER BY loaded_at) AS rn FROM blocks)
WHERE rn = 1
"""


# ---------------------------------------------------------------- second chain


def chain_daily_counts(chain_txns: DataFrame) -> DataFrame:
    """Per UTC day: transactions with a non-NULL index, repeated deliveries included."""
    return count_by_day(chain_txns.select("block_timestamp", "transaction_index"), "block_timestamp",
                        "transaction_index", name="transactions")


def chain_daily_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return chain_daily_counts(read_table(spark, root, "chain_txns"))


CHAIN_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, COUNT(transaction_index) AS transactions
FROM chain_txns
GROUP BY 1
"""


def today_chain_count(chain_txns: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Today's second-chain transactions as at most one row; no rows today give no row."""
    today = today_of(as_of)
    kept = filter_current_day(chain_txns.select("block_timestamp", "transaction_index"), "block_timestamp", as_of)
    return kept.groupBy(F.lit(today.isoformat()).alias("eth_date")).agg(
        F.count("transaction_index").alias("today_transaction")
    )


def today_chain_count_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return today_chain_count(read_table(spark, root, "chain_txns"))


TODAY_CHAIN_COUNT_SQL = """
SELECT '2025-04-18' AS eth_date, COUNT(transaction_index) AS today_transaction
FROM chain_txns
WHERE CAST(timezone('UTC', block_timestamp) AS DATE) = DATE '2025-04-18'
GROUP BY 1
"""


def panel_two_chains(blocks: DataFrame, chain_txns: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily block totals with today's second-chain count beside today's row (NULL elsewhere)."""
    totals = daily_transactions(blocks, as_of)
    today = today_chain_count(chain_txns, as_of)
    joined = join_on_date(totals, today, "date_", "eth_date", "left", broadcast_right=True)
    return joined.select("date_", "total_transactions", "eth_date", "today_transaction")


def panel_two_chains_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return panel_two_chains(read_table(spark, root, "blocks"), read_table(spark, root, "chain_txns"))


PANEL_TWO_CHAINS_SQL = f"""
WITH t AS ({DAILY_TRANSACTIONS_SQL}), c AS ({TODAY_CHAIN_COUNT_SQL})
SELECT t.date_, t.total_transactions, c.eth_date, c.today_transaction
FROM t LEFT JOIN c ON t.date_ = c.eth_date
"""


def two_chain_daily_panel(blocks: DataFrame, chain_txns: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily block totals beside the second chain's count of the same day, every day."""
    totals = daily_transactions(blocks, as_of)
    # No day before the totals' first month can match, so the scan may skip what lies before it.
    recent = chain_txns.where(F.col("block_timestamp") >= day_start(trailing_month_bound(as_of, TRAILING_MONTHS)))
    counts = chain_daily_counts(recent).select(date_text("day").alias("chain_day"),
                                                   F.col("transactions").alias("chain_transactions"))
    joined = join_on_date(totals, counts, "date_", "chain_day", "left")
    return joined.select("date_", "total_transactions", "chain_transactions")


def two_chain_daily_panel_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return two_chain_daily_panel(read_table(spark, root, "blocks"), read_table(spark, root, "chain_txns"))


TWO_CHAIN_DAILY_PANEL_SQL = f"""
WITH t AS ({DAILY_TRANSACTIONS_SQL}), c AS ({CHAIN_DAILY_COUNTS_SQL})
SELECT t.date_, t.total_transactions, c.transactions AS chain_transactions
FROM t LEFT JOIN c ON t.date_ = CAST(c.day AS VARCHAR)
"""


def chain_txns_dedup(chain_txns: DataFrame) -> DataFrame:
    """One row per transaction hash; repeated deliveries are identical and collapse."""
    return first_per_key(chain_txns, ["tx_hash"], ["block_number", "block_timestamp"])


def chain_txns_dedup_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return chain_txns_dedup(read_table(spark, root, "chain_txns"))


CHAIN_TXNS_DEDUP_SQL = """
SELECT DISTINCT tx_hash, block_number, block_timestamp, transaction_index, from_address, to_address,
       value, gas, gas_price, receipt_status, input
FROM chain_txns
"""


def approx_daily_active_senders(chain_txns: DataFrame) -> DataFrame:
    """Per UTC day: estimated distinct senders (case-insensitive) and the exact row count."""
    return approx_distinct_by_period(
        chain_txns.select("block_timestamp", "from_address"), "block_timestamp", F.lower(F.col("from_address")),
        name="active_senders", count_name="transactions",
    )


def approx_daily_active_senders_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_senders(read_table(spark, root, "chain_txns"))
