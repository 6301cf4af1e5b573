"""Column-level helpers shared by every operator."""

from seriesmart.functions.documents import document_key, has_value, parse_document
from seriesmart.functions.numeric import to_number
from seriesmart.functions.time import (
    DEFAULT_AS_OF,
    as_of_utc,
    date_text,
    day_start,
    epoch_millis,
    month_start,
    timestamp_literal,
    today_of,
    trailing_month_bound,
    utc_date,
)

__all__ = [
    "DEFAULT_AS_OF",
    "as_of_utc",
    "date_text",
    "day_start",
    "document_key",
    "epoch_millis",
    "has_value",
    "month_start",
    "parse_document",
    "timestamp_literal",
    "to_number",
    "today_of",
    "trailing_month_bound",
    "utc_date",
]
