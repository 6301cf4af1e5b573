"""Where coins went on the second chain, and what they had cost those who passed them on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmart.functions.time import utc_date
from seriesmart.plans.point_in_time import priced_transactions
from seriesmart.sinks.tables import scratch_path
from seriesmart.sources.tables import read_table


def _stored(frame: DataFrame, path: str) -> DataFrame:
    """Write a step's result where a lost executor cannot take it along, and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def coin_transfers(chain_txns: DataFrame) -> DataFrame:
    """Transactions that moved coins to an address, each once: sender and receiver in lower case, ts, value."""
    moved = chain_txns.where(
        "value > 0 AND to_address IS NOT NULL AND (receipt_status IS NULL OR receipt_status <> 0)")
    return moved.select(
        "tx_hash", F.lower("from_address").alias("sender"), F.lower("to_address").alias("receiver"),
        F.col("block_timestamp").alias("ts"), "value").dropDuplicates(["tx_hash"]).drop("tx_hash")


def largest_sender(transfers: DataFrame) -> str | None:
    """The address that sent the most coins; of equal ones the lesser."""
    sums = transfers.groupBy("sender").agg(F.sum("value").alias("value"))
    first = sums.orderBy(F.desc("value"), "sender").first()
    return first and first.sender


def fund_trace(chain_txns: DataFrame, folder: str, start: str | None = None) -> DataFrame:
    """Every address that coins of ``start`` may have reached, when at the earliest, and by which transfers.

    Whatever an address sends after it was first reached may be coins traced to it. Each round follows the
    transfers of the addresses that the last one reached, or reached earlier than known, until there are
    none; so a round joins few addresses, and the number of rounds is that of the steps on the longest of
    the earliest ways. ``folder`` keeps the rounds' results.
    """
    transfers = _stored(coin_transfers(chain_txns), f"{folder}/transfers")
    start = (start and start.lower()) or largest_sender(transfers)
    spark = transfers.sparkSession
    others = transfers.where(F.col("receiver") != F.lit(start))
    always = F.timestamp_seconds(F.lit(-62_000_000_000))
    reached = spark.range(1).select(F.lit(start).cast("string").alias("address"), always.alias("since"), F.lit(True).alias("new"))
    number = 0
    while not reached.where("new").isEmpty():
        number += 1
        news = reached.where("new").select("address", "since")
        arrivals = others.join(news, (F.col("sender") == F.col("address")) & (F.col("ts") > F.col("since"))).select(
            F.col("receiver").alias("address"), F.col("ts").alias("since"), F.lit(True).alias("arrival"))
        known = reached.select("address", "since", F.lit(False).alias("arrival"))
        before = F.min(F.when(~F.col("arrival"), F.col("since")))
        merged = known.unionByName(arrivals).groupBy("address").agg(F.min("since").alias("since"), before.alias("before"))
        new = F.col("before").isNull() | (F.col("since") < F.col("before"))
        reached = _stored(merged.select("address", "since", new.alias("new")), f"{folder}/round-{number}")
    traced = others.join(reached, (F.col("sender") == F.col("address")) & (F.col("ts") > F.col("since")))
    return traced.groupBy(F.col("receiver").alias("address")).agg(
        F.min("ts").alias("reached_at"), F.count("*").alias("transfers"), F.sum("value").alias("value"))


def fund_trace_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return fund_trace(read_table(spark, root, "chain_txns"), scratch_path(spark, "fund_trace"))


TINY = 1e-9
"""Coins below this are what is left of rounding."""


def realized_gains(chain_txns: DataFrame, ticks: DataFrame, series_id: str = "ethereum/usd") -> DataFrame:
    """Per address that sent coins: how many left its holding, what they had cost and what they were worth then.

    Coins leave in the order they came, so those that left are always the first ones received, and their cost
    follows from running totals alone: no receipt has to be matched with a payment. Coins sent beyond the
    holding are the highest excess of what was sent over what was received so far; they are left out.

    Totals run within each address and day and start from the days before, so a busy address is no single
    task's work. Transfers to oneself are ignored.
    """
    priced = priced_transactions(chain_txns.where("value > 0"), ticks, series_id).where("price IS NOT NULL").select(
        "ts", "place", utc_date("ts").alias("day"), "value", "price",
        F.lower("from_address").alias("sender"), F.lower("to_address").alias("receiver"),
    ).where("receiver IS NULL OR sender <> receiver")
    sides = F.explode(F.array(
        F.struct(F.col("sender").alias("address"), F.col("value").alias("sent"), F.lit(0.0).alias("received")),
        F.struct(F.col("receiver").alias("address"), F.lit(0.0).alias("sent"), F.col("value").alias("received"))))
    moves = priced.select("ts", "place", "day", "price", sides.alias("side")).select(
        "ts", "place", "day", "price", "side.*").where("address IS NOT NULL")

    so_far = Window.partitionBy("address", "day").orderBy("ts", "place").rowsBetween(Window.unboundedPreceding, 0)
    moves = moves.withColumns({"out": F.sum("sent").over(so_far), "in": F.sum("received").over(so_far)})
    moves = moves.withColumn("excess", F.max(F.col("out") - F.col("in")).over(so_far))

    days = moves.groupBy("address", "day").agg(
        F.sum("sent").alias("day_out"), F.sum("received").alias("day_in"), F.max("excess").alias("day_excess"))
    earlier = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("address")
    days = days.withColumns({
        "out_before": F.coalesce(F.sum("day_out").over(earlier), F.lit(0.0)),
        "in_before": F.coalesce(F.sum("day_in").over(earlier), F.lit(0.0))})
    days = days.withColumn("peak", F.col("out_before") - F.col("in_before") + F.col("day_excess"))
    days = days.select(
        "address", "day", "out_before", "in_before",
        F.greatest(F.lit(0.0), F.max("peak").over(earlier)).alias("lost_before"),
        (F.sum("day_out").over(whole) - F.greatest(F.lit(0.0), F.max("peak").over(whole))).alias("left"),
        F.sum("day_out").over(whole).alias("sent_ever")).where("sent_ever > 0").drop("sent_ever")

    lost = F.greatest(F.col("lost_before"), F.col("out_before") - F.col("in_before") + F.col("excess"))
    in_day = Window.partitionBy("address", "day").orderBy("ts", "place")
    moves = moves.join(days, ["address", "day"]).withColumn("lost", lost)
    passed_on = F.col("sent") - F.col("lost") + F.coalesce(F.lag("lost").over(in_day), F.col("lost_before"))
    first = F.col("in_before") + F.col("in") - F.col("received")
    moves = moves.select(
        "address", "price", "sent", F.when(passed_on > TINY, F.least(passed_on, "sent")).otherwise(0.0).alias("coins"),
        F.greatest(F.lit(0.0), F.least("received", F.col("left") - first)).alias("used"))
    return moves.groupBy("address").agg(
        F.sum("coins").alias("coins"), F.sum(F.when(F.col("used") > TINY, F.col("used") * F.col("price")).otherwise(0.0)).alias("cost"),
        F.sum(F.col("coins") * F.col("price")).alias("proceeds"))


def realized_gains_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return realized_gains(read_table(spark, root, "chain_txns"), read_table(spark, root, "price_ticks"))
