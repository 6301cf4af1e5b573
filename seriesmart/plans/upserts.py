"""Keyed merges that maintain clean tables as new deliveries arrive.

Newest-wins upserts (share history, observation vintages) keep per key the row with the greatest
ordering among the stored table and the new rows. Insert-only merges (blocks, transactions,
incidents) append only keys or rows the table does not hold yet. Both are idempotent: merging the
same rows again leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.time import month_start, utc_date
from seriesmart.plans.chain import blocks_dedup, chain_txns_dedup
from seriesmart.plans.economy import observation_vintage_latest
from seriesmart.plans.incidents import INCIDENT_COLUMNS
from seriesmart.plans.market import share_snapshots
from seriesmart.sinks.tables import insert_new_rows, merge_latest, scratch_path
from seriesmart.sources.tables import read_table


def share_history_rows(responses: DataFrame) -> DataFrame:
    """Share snapshots keyed by UTC day, with ``fetched_at`` kept for later merges."""
    return share_snapshots(responses).select(
        F.col("date").cast("date").alias("date"), "btc_dominance", "usdt_dominance", "response_id", "fetched_at")


def merge_share_history(spark: SparkSession, path: str, responses: DataFrame) -> int:
    """Merge global responses into the share history: per day, the newest snapshot wins."""
    return merge_latest(spark, path, share_history_rows(responses), ["date"], ["fetched_at", "response_id"])


def share_history_upsert_from_tables(spark: SparkSession, root: str) -> DataFrame:
    path = f"{scratch_path(spark, 'share_history_upsert')}/table"
    merge_share_history(spark, path, read_table(spark, root, "api_responses"))
    return spark.read.parquet(path).select("date", "btc_dominance", "usdt_dominance", "response_id")


def merge_vintages(spark: SparkSession, path: str, observations: DataFrame) -> int:
    """Upsert observation vintages: a date's row changes only for a greater ``realtime_start``."""
    return merge_latest(spark, path, observation_vintage_latest(observations), ["series_id", "obs_date"],
                        ["realtime_start"])


def insert_blocks(spark: SparkSession, path: str, blocks: DataFrame) -> int:
    """Insert blocks whose hash the clean table lacks, each as its earliest delivery.

    The clean table is partitioned by ``timestamp_month``; a block's deliveries share it.
    """
    return insert_new_rows(spark, path, blocks_dedup(blocks), ["block_hash"], partition_col="timestamp_month")


def insert_transactions(spark: SparkSession, path: str, chain_txns: DataFrame) -> int:
    """Insert transactions whose hash the clean table lacks.

    The clean table is partitioned by ``block_month``, the UTC month of the block, which all
    deliveries of a hash share.
    """
    rows = chain_txns_dedup(chain_txns).withColumn("block_month", month_start(utc_date(F.col("block_timestamp"))))
    return insert_new_rows(spark, path, rows, ["tx_hash"], partition_col="block_month")


def clean_blocks_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Merge the delivered blocks into a new clean table and read it back."""
    path, blocks = f"{scratch_path(spark, 'clean_blocks')}/table", read_table(spark, root, "blocks")
    insert_blocks(spark, path, blocks)
    return spark.read.schema(blocks.schema).parquet(path).select(*blocks_dedup(blocks).columns)


def clean_transactions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Merge the delivered transactions into a new clean table and read it back."""
    path, delivered = f"{scratch_path(spark, 'clean_transactions')}/table", read_table(spark, root, "chain_txns")
    insert_transactions(spark, path, delivered)
    return spark.read.parquet(path).select(*chain_txns_dedup(delivered).columns)


def latest_vintages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Merge the published observations into a new table of newest vintages and read it back."""
    path = f"{scratch_path(spark, 'latest_vintages')}/table"
    merge_vintages(spark, path, read_table(spark, root, "econ_observations"))
    return spark.read.parquet(path)


def clean_incidents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Merge the reported incidents into a new clean table and read it back."""
    path = f"{scratch_path(spark, 'clean_incidents')}/table"
    insert_incidents(spark, path, read_table(spark, root, "crimes"))
    return spark.read.parquet(path).select(*INCIDENT_COLUMNS)


def insert_incidents(spark: SparkSession, path: str, crimes: DataFrame) -> int:
    """Insert incident rows not already present, comparing all columns with NULLs equal.

    The clean table is partitioned by ``occurred_month``, the UTC month of ``timestamp``.
    """
    rows = crimes.select(*INCIDENT_COLUMNS).distinct().withColumn(
        "occurred_month", month_start(utc_date(F.col("timestamp"))))
    return insert_new_rows(spark, path, rows, partition_col="occurred_month")
