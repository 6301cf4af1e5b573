"""Histories that summarise raw rows per address, coin pair, stock ticker, incident type and refresh job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmart.functions.time import utc_date
from seriesmart.sources.tables import read_table


def address_activity(chain_txns: DataFrame) -> DataFrame:
    """Lifetime transactions and coins sent and received by every address, first and last seen.

    Each hash counts once and case carries no meaning. Failed transactions count but move no coins.
    Both sides of a transaction are summed before the shuffle, so a busy contract loads no single task.
    """
    once = chain_txns.select(
        "tx_hash", "from_address", "to_address", "value", "receipt_status", "block_timestamp"
    ).dropDuplicates(["tx_hash"])
    moved = F.when(F.coalesce(F.col("receipt_status"), F.lit(1)) != 0, F.col("value")).otherwise(0.0)
    sides = F.array(
        F.struct(F.col("from_address").alias("address"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
        F.struct(F.col("to_address").alias("address"), F.lit(0).alias("sent"), F.lit(1).alias("received")),
    )
    rows = once.select(F.explode(sides).alias("side"), moved.alias("moved"), "block_timestamp")
    return (
        rows.where(F.col("side.address").isNotNull())
        .groupBy(F.lower("side.address").alias("address"))
        .agg(
            F.sum("side.sent").alias("sent"), F.sum("side.received").alias("received"),
            F.sum(F.col("side.sent") * F.col("moved")).alias("value_sent"),
            F.sum(F.col("side.received") * F.col("moved")).alias("value_received"),
            F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen"),
        )
    )


def address_activity_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return address_activity(read_table(spark, root, "chain_txns"))


def coin_daily_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and tick count per coin pair and UTC day.

    Ticks equal in series, time and price are one tick received again: the smallest tick_id counts.
    """
    once = ticks.where(F.col("price").isNotNull()).groupBy("series_id", "ts", "price").agg(
        F.min(F.struct("tick_id", "volume")).alias("tick"))
    order = F.struct("ts", "tick.tick_id")
    return once.groupBy("series_id", utc_date("ts").alias("day")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("tick.volume").alias("volume"), F.count("*").alias("ticks"),
    )


def coin_daily_bars_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return coin_daily_bars(read_table(spark, root, "price_ticks"))


def refresh_audit_history(audit: DataFrame) -> DataFrame:
    """Each job run with the rows its latest good run before it loaded, and the change since.

    Runs follow each other by finish time. The table holds one short row a run.
    """
    earlier = Window.partitionBy("job").orderBy("finished_at").rowsBetween(Window.unboundedPreceding, -1)
    good = F.when(F.col("status") == "ok", F.col("rows_loaded"))
    return (
        audit.distinct()
        .withColumn("previous_rows", F.last(good, ignorenulls=True).over(earlier))
        .withColumn("rows_change", F.col("rows_loaded") - F.col("previous_rows"))
    )


def refresh_audit_history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return refresh_audit_history(read_table(spark, root, "refresh_audit"))


def coin_ticker_correlation(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Correlation of every coin pair's returns with every stock ticker's, over the dates that both have.

    A return spans the time since the previous common date, so weekends are bridged on both sides alike.
    """
    above_zero = (F.col("close") > 0) & ~F.isnan("close")
    coins = coin_daily_bars(ticks).where(above_zero).select("series_id", "day", F.col("close").alias("coin"))
    stocks = bars.where(above_zero).select("ticker", F.col("bar_date").alias("day"), F.col("close").alias("stock")).distinct()
    by_day = Window.partitionBy("series_id", "ticker").orderBy("day")
    returns = coins.join(stocks, "day").select(
        "series_id", "ticker", *((F.col(side) / F.lag(side).over(by_day) - 1).alias(side) for side in ("coin", "stock"))
    ).where("coin IS NOT NULL")
    varied = (F.min("coin") < F.max("coin")) & (F.min("stock") < F.max("stock"))
    # corr() fails on returns that are all equal.
    correlation = F.try_divide(F.covar_pop("coin", "stock"), F.stddev_pop("coin") * F.stddev_pop("stock"))
    return returns.groupBy("series_id", "ticker").agg(
        F.count("*").alias("returns"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    ).where("returns >= 2")


def coin_ticker_correlation_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return coin_ticker_correlation(read_table(spark, root, "price_ticks"), read_table(spark, root, "index_bars"))


def incident_clearance_cohorts(crimes: DataFrame) -> DataFrame:
    """Each month's incidents by type: how many were cleared since, and the median days that took.

    Repeated rows count once. Clearances dated before the incident count as negative days.
    """
    days = (F.unix_micros("clearance_date") - F.unix_micros("timestamp")) / 86_400_000_000
    return crimes.distinct().groupBy(F.trunc(utc_date("timestamp"), "month").alias("month"), "primary_type").agg(
        F.count("*").alias("incidents"), F.count("clearance_date").alias("cleared"),
        (F.count("clearance_date") / F.count("*")).alias("cleared_share"), F.median(days).alias("median_days"),
    )


def incident_clearance_cohorts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return incident_clearance_cohorts(read_table(spark, root, "crimes"))
