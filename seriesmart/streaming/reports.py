"""Run the streams over a folder of tables until all landed files are processed.

Each run gets a new folder under the shared checkpoint folder for its target table and its
checkpoint, streams the named table's files with an available-now trigger, and returns the target
as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmart.plans.chain import BLOCKS_DAILY_TOTALS_SQL, CHAIN_DAILY_COUNTS_SQL, DAILY_TRANSACTIONS_COLUMNS
from seriesmart.plans.incidents import MONTHLY_INCIDENTS_COLUMNS
from seriesmart.plans.market import DAILY_FIRST_TICK_ALL_SERIES_SQL
from seriesmart.sinks.tables import is_folder, path_exists, read_back, scratch_path
from seriesmart.sources.responses import RESPONSE_SCHEMA
from seriesmart.sources.tables import table_path
from seriesmart.streaming.ingest import start_price_history_stream, start_responses_ingest
from seriesmart.streaming.panel import PANEL_SOURCES, start_daily_panel_streams
from seriesmart.streaming.rollups import (
    read_stream,
    start_chain_daily_count_stream,
    start_daily_first_tick_stream,
    start_daily_transactions_stream,
    start_incidents_monthly_stream,
)


CHAIN_COUNTS_SCHEMA = "day DATE, transactions BIGINT"
FIRST_TICKS_SCHEMA = "series_id STRING, day DATE, first_ts TIMESTAMP, price DOUBLE, ticks BIGINT"
PRICE_HISTORY_SCHEMA = "series_id STRING, date DATE, price DOUBLE, response_id BIGINT, fetched_at TIMESTAMP"


def _result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stream's target with its declared columns; empty when no batch has written it yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    columns = [field.strip().split(" ")[0] for field in schema.split(",")]
    return spark.read.schema(schema).parquet(path).select(*columns)


def _table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream a table's files: the files of a table folder, or a single-file table in ``root``."""
    path = table_path(root, name)
    if is_folder(spark, path):
        return read_stream(spark, path)
    return read_stream(spark, root, f"{name}.parquet")


def daily_transactions_stream_from_tables(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "daily_transactions_stream")
    start_daily_transactions_stream(_table_stream(spark, root, "blocks"), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_back(spark, f"{run}/table", DAILY_TRANSACTIONS_COLUMNS)


def chain_daily_count_stream_from_tables(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "chain_daily_count_stream")
    start_chain_daily_count_stream(_table_stream(spark, root, "chain_txns"), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return _result(spark, f"{run}/table", CHAIN_COUNTS_SCHEMA)


def incidents_monthly_stream_from_tables(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "incidents_monthly_stream")
    start_incidents_monthly_stream(_table_stream(spark, root, "crimes"), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_back(spark, f"{run}/table", MONTHLY_INCIDENTS_COLUMNS)


def daily_first_tick_stream_from_tables(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "daily_first_tick_stream")
    start_daily_first_tick_stream(_table_stream(spark, root, "price_ticks"), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return _result(spark, f"{run}/table", FIRST_TICKS_SCHEMA)


def responses_ingest_stream_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The accepted table of the ingest; the rejects sit beside it in the same run folder."""
    run = scratch_path(spark, "responses_ingest_stream")
    start_responses_ingest(_table_stream(spark, root, "api_responses"), f"{run}/accepted", f"{run}/rejects",
                           f"{run}/checkpoint").awaitTermination()
    return _result(spark, f"{run}/accepted", RESPONSE_SCHEMA)


def price_history_upsert_from_tables(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "price_history_upsert")
    start_price_history_stream(_table_stream(spark, root, "api_responses"), f"{run}/table",
                               f"{run}/checkpoint").awaitTermination()
    return _result(spark, f"{run}/table", PRICE_HISTORY_SCHEMA)


PANEL_SCHEMA = "day DATE, total_transactions BIGINT, chain_transactions BIGINT, price DOUBLE, close DOUBLE"


def daily_panel_stream_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The panel after the four tables' files have been streamed."""
    run = scratch_path(spark, "daily_panel_stream")
    tables = {name: _table_stream(spark, root, name) for name in PANEL_SOURCES}
    for query in start_daily_panel_streams(tables, f"{run}/table", f"{run}/parts", f"{run}/checkpoint"):
        query.awaitTermination()
    return _result(spark, f"{run}/table", PANEL_SCHEMA)


DAILY_PANEL_SQL = f"""
WITH b AS ({BLOCKS_DAILY_TOTALS_SQL}), c AS ({CHAIN_DAILY_COUNTS_SQL}),
t AS (SELECT day, price FROM ({DAILY_FIRST_TICK_ALL_SERIES_SQL}) WHERE series_id = 'bitcoin/usd')
SELECT day, total_transactions, transactions AS chain_transactions, price, close
FROM b FULL JOIN c USING (day) FULL JOIN t USING (day)
LEFT JOIN (SELECT DISTINCT bar_date AS day, close FROM index_bars WHERE ticker = '^BRD500') USING (day)
"""
