"""Streaming ingest of stored feed responses, the incremental price history and the clean tables.

The ingest writes each micro-batch into its own ``batch_id`` partition of the accepted and the
rejects tables with dynamic partition overwrite, so a replayed batch replaces exactly what it wrote
before: every response lands once, in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesmart.functions.time import month_start, utc_date
from seriesmart.plans.chain import blocks_dedup
from seriesmart.plans.market import price_offers
from seriesmart.plans.upserts import insert_blocks, insert_transactions
from seriesmart.sinks.tables import merge_latest, path_exists
from seriesmart.sources.responses import RESPONSE_COLUMNS, validate_responses
from seriesmart.streaming.rollups import start_batches


AUDIT_COUNTS = "rows_read BIGINT, rows_new BIGINT, rows_repeated BIGINT"


def _write_batch_partition(frame: DataFrame, path: str, batch_id: int) -> None:
    (frame.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start_responses_ingest(responses: DataFrame, accepted: str, rejects: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Validate responses as they land; ok ones go to ``accepted``, the rest with their verdict to ``rejects``."""

    def route(batch: DataFrame, batch_id: int) -> None:
        validated = validate_responses(batch).persist()
        try:
            _write_batch_partition(validated.where(F.col("verdict") == "ok").select(*RESPONSE_COLUMNS), accepted, batch_id)
            _write_batch_partition(validated.where(F.col("verdict") != "ok"), rejects, batch_id)
        finally:
            validated.unpersist()

    return start_batches(responses.select(*RESPONSE_COLUMNS), "append", route, checkpoint, available_now)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read an ingest table without its batch partition column."""
    return spark.read.parquet(path).drop("batch_id")


def start_price_history_stream(responses: DataFrame, target: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Merge each batch of market-chart responses into the per-day price history.

    The merge keeps, per (series_id, date), the offer with the latest ``fetched_at`` and then the
    larger ``response_id``, so arrival order, batch sizes and replays do not change the table. The
    history is partitioned by ``month``; a batch rewrites only the months its responses cover.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        offers = price_offers(batch).withColumn("month", month_start("date"))
        merge_latest(batch.sparkSession, target, offers, ["series_id", "date"], ["fetched_at", "response_id"],
                     partition_col="month")

    return start_batches(responses, "append", merge, checkpoint, available_now)


def start_clean_blocks_stream(blocks: DataFrame, target: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Maintain the clean block table as deliveries land: new hashes are inserted, known ones kept.

    A replayed batch finds its hashes already stored and appends nothing.
    """

    def insert(batch: DataFrame, batch_id: int) -> None:
        insert_blocks(batch.sparkSession, target, batch)

    return start_batches(blocks, "append", insert, checkpoint, available_now)


def start_clean_transactions_stream(chain_txns: DataFrame, target: str, checkpoint: str,
                                    available_now: bool = True) -> StreamingQuery:
    """Maintain the clean transaction table as deliveries land, one row per hash."""

    def insert(batch: DataFrame, batch_id: int) -> None:
        insert_transactions(batch.sparkSession, target, batch)

    return start_batches(chain_txns, "append", insert, checkpoint, available_now)


def start_audited_blocks_stream(blocks: DataFrame, target: str, audit: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Add the blocks of each delivery that are new to the clean table and audit the delivery.

    One micro-batch is one delivery. Both tables keep a batch's rows in partitions of its own, which a
    replay replaces, and a batch is compared only with what others have stored. So one that is cut off
    anywhere, even between the two writes, is neither loaded nor audited twice. The audit has a row a
    batch: the month it was delivered in, the rows read, and how many blocks were new or repeated.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        read = batch.agg(F.count("*").alias("rows"), F.min("loaded_at").alias("first")).first()
        if read.rows == 0:
            return
        fresh = blocks_dedup(batch)
        if path_exists(spark, target):
            stored = spark.read.parquet(target).where(F.col("batch_id") != batch_id)
            fresh = fresh.join(stored.select("block_hash"), "block_hash", "left_anti")
        counter = Observation()
        _write_batch_partition(fresh.observe(counter, F.count("*").alias("rows")), target, batch_id)
        new = counter.get.get("rows", 0)
        row = spark.createDataFrame([(read.first, read.rows, new, read.rows - new)], "first timestamp, " + AUDIT_COUNTS)
        row = row.select(month_start(utc_date("first")).alias("delivery"), "rows_read", "rows_new", "rows_repeated")
        _write_batch_partition(row, audit, batch_id)

    return start_batches(blocks, "append", load, checkpoint, available_now)
