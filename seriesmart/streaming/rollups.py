"""Streaming rollups whose final table equals the batch report over all rows.

The rollup keys (days, months, series and days) are few, so the aggregation state stays small
however many rows arrive. Late rows simply update their own group; no watermark drops them.
Complete-mode streams replace their target after each batch; update-mode streams rewrite only
the groups a batch changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seriesmart.functions.time import DEFAULT_AS_OF, as_of_utc, date_text, month_start, utc_date
from seriesmart.operators.filters import filter_trailing_months
from seriesmart.operators.rollups import count_by_month
from seriesmart.plans.chain import DAILY_TRANSACTIONS_COLUMNS, TRAILING_MONTHS, chain_daily_counts
from seriesmart.plans.incidents import MONTHLY_INCIDENTS_COLUMNS
from seriesmart.plans.market import daily_first_tick_all_series
from seriesmart.sinks.schema import conform_schema
from seriesmart.sinks.tables import replace_groups, replace_table


def read_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, schema: StructType | str | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, oldest first, whatever their names.

    ``file_glob`` narrows them down, for a folder that holds several tables. Without ``schema`` it is read from the files already there; pass one for a folder that starts empty.
    """
    if schema is None:
        schema = (spark.read.option("pathGlobFilter", file_glob) if file_glob else spark.read).parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_batches(frame: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start ``frame`` with ``sink`` as its foreachBatch writer and a checkpoint.

    ``available_now`` processes what has landed and stops; otherwise a batch runs every minute.
    """
    writer = frame.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_transactions_stream(blocks: DataFrame, target: str, checkpoint: str,
                                    as_of: datetime | None = DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Keep the trailing-months daily totals current; the target is replaced after each batch.

    The state holds every day. The month bound applies to what a batch writes, so days leave the window
    as time passes or when the stream restarts with a later ``as_of``; with None each batch reads the clock.
    """
    rollup = blocks.groupBy("timestamp_month", utc_date("timestamp").alias("day")).agg(
        F.sum("transaction_count").alias("total"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        kept = filter_trailing_months(batch, "timestamp_month", as_of_utc(as_of), TRAILING_MONTHS)
        daily = kept.groupBy(date_text("day").alias("date_")).agg(F.sum("total").alias("total_transactions"))
        replace_table(conform_schema(daily, DAILY_TRANSACTIONS_COLUMNS), target)

    return start_batches(rollup, "complete", replace, checkpoint, available_now)


def start_chain_daily_count_stream(chain_txns: DataFrame, target: str, checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Keep daily second-chain transaction counts current; the target is replaced after each batch."""
    rollup = chain_daily_counts(chain_txns)

    def replace(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, target)

    return start_batches(rollup, "complete", replace, checkpoint, available_now)


def start_incidents_monthly_stream(crimes: DataFrame, target: str, checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Keep monthly cleared-incident counts current in a month-partitioned table.

    Only the months a batch changed are emitted (update mode), and only their partitions are
    rewritten (dynamic partition overwrite). A NULL month has its own partition.
    """
    rollup = count_by_month(crimes.select("clearance_date", "unique_key"), "clearance_date", "unique_key",
                            name="total_crimes")

    def overwrite_touched(batch: DataFrame, batch_id: int) -> None:
        conformed = conform_schema(batch, MONTHLY_INCIDENTS_COLUMNS).repartition("month")
        (conformed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(target))

    return start_batches(rollup, "update", overwrite_touched, checkpoint, available_now)


def start_daily_first_tick_stream(ticks: DataFrame, target: str, checkpoint: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Keep each coin pair's earliest tick of the day current, late ticks included.

    The target is partitioned by ``month``; a batch rewrites only the months whose days it changed.
    """
    rollup = daily_first_tick_all_series(ticks).withColumn("month", month_start("day"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        replace_groups(batch.sparkSession, target, batch, ["series_id", "day"], partition_col="month")

    return start_batches(rollup, "update", merge, checkpoint, available_now)
