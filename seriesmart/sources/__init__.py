"""Scans: Parquet tables, SQL over tables, header CSV files and stored feed responses."""

from seriesmart.sources.responses import (
    RESPONSE_KEYS,
    decode_observations,
    decode_price_pairs,
    decode_share_snapshot,
    latest_response,
    latest_usable_responses,
    raise_on_http_error,
    read_responses,
    response_verdict,
    split_validated,
    validate_responses,
    with_document,
)
from seriesmart.sources.tables import read_csv, read_table, scan_sql, scan_ticker_bars, table_path

__all__ = [
    "RESPONSE_KEYS",
    "decode_observations",
    "decode_price_pairs",
    "decode_share_snapshot",
    "latest_response",
    "latest_usable_responses",
    "raise_on_http_error",
    "read_csv",
    "read_responses",
    "read_table",
    "response_verdict",
    "scan_sql",
    "scan_ticker_bars",
    "split_validated",
    "table_path",
    "validate_responses",
    "with_document",
]
