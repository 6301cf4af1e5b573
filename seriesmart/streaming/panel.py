"""A daily panel of four tables that is kept current while their rows arrive.

Each micro-batch is reduced to one partial row a day and stored under its own source and batch id; a
replay replaces exactly these rows. The panel's days are put together from the partial rows of all
batches, for the months a batch touched. Sums and firsts combine in any order, so neither late rows nor
the order of the streams change the panel, and Spark keeps no state that grows with history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesmart.functions.time import month_start, utc_date
from seriesmart.plans.chain import chain_daily_counts
from seriesmart.sinks.tables import replace_partitions
from seriesmart.streaming.rollups import start_batches

PARTS_SCHEMA = (
    "day DATE, total_transactions BIGINT, chain_transactions BIGINT, first_tick STRUCT<ts: TIMESTAMP, tick_id: BIGINT, "
    "price: DOUBLE>, close DOUBLE, source STRING, month DATE, batch_id BIGINT"
)


def _block_days(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(utc_date("timestamp").alias("day")).agg(F.sum("transaction_count").alias("total_transactions"))


def _chain_days(chain_txns: DataFrame) -> DataFrame:
    return chain_daily_counts(chain_txns).withColumnRenamed("transactions", "chain_transactions")


def _tick_days(ticks: DataFrame) -> DataFrame:
    bitcoin = ticks.where(F.col("series_id") == "bitcoin/usd")
    return bitcoin.groupBy(utc_date("ts").alias("day")).agg(F.min(F.struct("ts", "tick_id", "price")).alias("first_tick"))


def _bar_days(bars: DataFrame) -> DataFrame:
    index = bars.where(F.col("ticker") == "^BRD500")
    return index.groupBy(F.col("bar_date").alias("day")).agg(F.max("close").alias("close"))


PANEL_SOURCES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "blocks": _block_days, "chain_txns": _chain_days, "price_ticks": _tick_days, "index_bars": _bar_days,
}


def panel_of(parts: DataFrame) -> DataFrame:
    """One row a day from partial rows; days that only the index has are left out."""
    days = parts.groupBy("month", "day").agg(
        F.sum("total_transactions").alias("total_transactions"), F.sum("chain_transactions").alias("chain_transactions"),
        F.min("first_tick").getField("price").alias("price"), F.max("close").alias("close"),
        F.bool_or(F.col("source") != "index_bars").alias("has_rows"),
    )
    return days.where("has_rows").drop("has_rows")


def start_daily_panel_streams(tables: Mapping[str, DataFrame], panel: str, parts: str, checkpoint: str,
                              available_now: bool = True) -> list[StreamingQuery]:
    """Start one stream for each table (named as in PANEL_SOURCES) and keep the panel current.

    The panel is partitioned by ``month``, and a batch rewrites only the months its rows touch. The streams
    share it, so they have to run in one process.
    """
    turn = Lock()

    def writer(name: str):
        def load(batch: DataFrame, batch_id: int) -> None:
            days = PANEL_SOURCES[name](batch).withColumn("month", month_start("day"))
            labelled = days.withColumns({"source": F.lit(name), "batch_id": F.lit(batch_id)}).coalesce(1)
            with turn:
                (labelled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("source", "month", "batch_id").parquet(parts))
                stored = read_parts(batch.sparkSession, parts)
                own = stored.where((F.col("source") == name) & (F.col("batch_id") == batch_id))
                months = [row[0] for row in own.select("month").distinct().collect()]
                if months:
                    replace_partitions(panel_of(stored.where(F.col("month").isin(months))), panel, "month")

        return load

    return [start_batches(table, "append", writer(name), f"{checkpoint}/{name}", available_now)
            for name, table in tables.items()]


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The partial rows of all batches so far."""
    return spark.read.schema(PARTS_SCHEMA).parquet(path)
