"""Reports that look up what was known at a moment: the latest tick, bar or published value before it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmart.functions.numeric import to_number
from seriesmart.functions.time import DEFAULT_AS_OF, day_start, today_of, utc_date
from seriesmart.operators.dedup import first_per_key
from seriesmart.sources.tables import read_table


def point_in_time_panel(
    blocks: DataFrame, ticks: DataFrame, bars: DataFrame, observations: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Transactions, bitcoin price, stock index and consumer prices as known when each of 366 days began.

    Late blocks and later revisions never reach an earlier day. Each side is reduced to one row a day before
    the joins; what is older than the first day counts as known on it.
    """
    last = today_of(as_of)
    first = last - timedelta(days=365)
    days = ticks.sparkSession.range(366).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))

    arrived = blocks.where(
        (F.col("timestamp") >= day_start(first - timedelta(days=1))) & (F.col("timestamp") < day_start(last))
    ).where(utc_date("loaded_at") <= utc_date("timestamp"))
    totals = arrived.groupBy(F.date_add(utc_date("timestamp"), 1).alias("day")).agg(
        F.sum("transaction_count").alias("total_transactions"))

    known_ticks = ticks.where(
        (F.col("series_id") == "bitcoin/usd") & F.col("price").isNotNull() & (F.col("ts") < day_start(last)))
    prices = known_ticks.groupBy(F.greatest(F.date_add(utc_date("ts"), 1), F.lit(first)).alias("day")).agg(
        F.max_by("price", F.struct("ts", "tick_id")).alias("price"))

    known_bars = bars.where((F.col("ticker") == "^BRD500") & F.col("close").isNotNull() & (F.col("bar_date") < F.lit(last)))
    closes = known_bars.groupBy(F.greatest(F.date_add("bar_date", 1), F.lit(first)).alias("day")).agg(
        F.max_by("close", "bar_date").alias("close"))

    # A published value is current on the eves from realtime_start to realtime_end.
    since = F.greatest(F.date_add("realtime_start", 1), F.lit(first))
    until = F.date_add(F.least("realtime_end", F.lit(last - timedelta(days=1))), 1)
    published = observations.where(F.col("series_id") == "CPI_URBAN_ALL").select(
        "obs_date", "realtime_start", to_number("value").alias("value"), since.alias("since"), until.alias("until")
    ).where("value IS NOT NULL AND since <= until")
    newest = F.max(F.struct("obs_date", "realtime_start", "value"))
    levels = published.withColumn("day", F.explode(F.sequence("since", "until"))).groupBy("day").agg(newest.alias("cpi"))

    so_far = Window.orderBy("day")  # 366 rows
    joined = days.join(totals, "day", "left").join(prices, "day", "left").join(closes, "day", "left").join(levels, "day", "left")
    return joined.select(
        "day", "total_transactions", F.last("price", ignorenulls=True).over(so_far).alias("price"),
        F.last("close", ignorenulls=True).over(so_far).alias("close"),
        F.col("cpi.obs_date").alias("cpi_month"), F.col("cpi.value").alias("cpi"),
    )


def point_in_time_panel_from_tables(spark: SparkSession, root: str) -> DataFrame:
    tables = (read_table(spark, root, name) for name in ("blocks", "price_ticks", "index_bars", "econ_observations"))
    return point_in_time_panel(*tables)


def priced_transactions(chain_txns: DataFrame, ticks: DataFrame, series_id: str = "ethereum/usd") -> DataFrame:
    """Every transaction that did not fail once, with the latest tick's price before it (NULL without any).

    Returns ``tx_hash, from_address, to_address, ts, value, price, place``; ``place`` puts the transactions of one
    moment in the order of their hashes, for callers that need not carry the hash along. Transactions meet the
    ticks of their own hour; each hour opens with the last price of the hours before it. So no task holds more
    than an hour, and only one row an hour is put in order as a whole.
    """
    hour = F.floor(F.unix_micros("ts") / 3_600_000_000)
    delivered = chain_txns.select(
        "tx_hash", "receipt_status", "value", "from_address", "to_address", F.col("block_timestamp").alias("ts")).where(
        "receipt_status IS NULL OR receipt_status <> 0")
    sent = first_per_key(delivered, ["tx_hash"], ["ts"]).select(
        hour.alias("hour"), "ts", F.lit(2).alias("turn"), F.lit(0).cast("long").alias("tick_id"),
        F.lit(None).cast("double").alias("price"), "value", "tx_hash", "from_address", "to_address")
    quoted = ticks.where((F.col("series_id") == series_id) & F.col("price").isNotNull()).select(
        hour.alias("hour"), "ts", F.lit(1).alias("turn"), "tick_id", "price")
    closing = quoted.groupBy("hour").agg(F.max_by("price", F.struct("ts", "tick_id")).alias("price"))
    hours = delivered.select(hour.alias("hour"), F.lit(None).cast("double").alias("price")).distinct().unionByName(closing)
    before = Window.orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    opening = hours.withColumn("price", F.last("price", ignorenulls=True).over(before)).distinct().select(
        "hour", F.timestamp_seconds(F.col("hour") * 3600).alias("ts"), F.lit(0).alias("turn"),
        F.lit(0).cast("long").alias("tick_id"), "price")
    rows = sent.unionByName(quoted, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    by_hash = Window.partitionBy("hour").orderBy("ts", "turn", "tick_id", "tx_hash")
    in_order = Window.partitionBy("hour").orderBy("ts", "turn", "tick_id").rowsBetween(Window.unboundedPreceding, 0)
    priced = rows.withColumn("place", F.row_number().over(by_hash)).withColumn(
        "price", F.last("price", ignorenulls=True).over(in_order)).where("turn = 2")
    return priced.select("tx_hash", "from_address", "to_address", "ts", "value", "price", "place")


def chain_value_usd_daily(chain_txns: DataFrame, ticks: DataFrame, series_id: str = "ethereum/usd") -> DataFrame:
    """Coins and dollars moved on the second chain each day, at the latest tick before each transaction."""
    priced = priced_transactions(chain_txns, ticks, series_id)
    return priced.groupBy(utc_date("ts").alias("day")).agg(
        F.count("*").alias("transactions"), F.sum("value").alias("value"),
        F.sum(F.col("value") * F.col("price")).alias("value_usd"), F.count_if(F.col("price").isNull()).alias("unpriced"),
    )


def chain_value_usd_daily_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return chain_value_usd_daily(read_table(spark, root, "chain_txns"), read_table(spark, root, "price_ticks"))
