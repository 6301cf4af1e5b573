"""Incremental versions of the rollups, the response ingest and the keyed upserts.

Every stream reads Parquet files as they land, keeps its progress and aggregation state in a
checkpoint folder, and writes through ``foreachBatch`` with writes that give the same table when
Spark replays a batch after a failure or a restart.
"""

from seriesmart.streaming.ingest import (
    start_clean_blocks_stream,
    start_clean_transactions_stream,
    start_price_history_stream,
    start_responses_ingest,
)
from seriesmart.streaming.rollups import (
    read_stream,
    start_chain_daily_count_stream,
    start_daily_first_tick_stream,
    start_daily_transactions_stream,
    start_incidents_monthly_stream,
)

__all__ = [
    "read_stream",
    "start_chain_daily_count_stream",
    "start_clean_blocks_stream",
    "start_clean_transactions_stream",
    "start_daily_first_tick_stream",
    "start_daily_transactions_stream",
    "start_incidents_monthly_stream",
    "start_price_history_stream",
    "start_responses_ingest",
]
