"""Table operators: time filters, period rollups, keyed picks, year-on-year change, joins and sketches."""

from seriesmart.operators.approx import approx_distinct_by_period, approx_quantiles_by_group
from seriesmart.operators.change import pct_change_year_ago
from seriesmart.operators.dedup import distinct_rows, first_per_key, latest_per_key
from seriesmart.operators.filters import (
    filter_current_day,
    filter_pruned_range,
    filter_series_since,
    filter_trailing_days,
    filter_trailing_months,
)
from seriesmart.operators.joins import join_on_date, join_series_chain
from seriesmart.operators.rollups import (
    aggregate_by_period,
    count_by_day,
    count_by_month,
    earliest_by_day,
    first_in_order_by_day,
    resample_monthly,
    row_count,
    sum_by_day,
)

__all__ = [
    "aggregate_by_period",
    "approx_distinct_by_period",
    "approx_quantiles_by_group",
    "count_by_day",
    "count_by_month",
    "distinct_rows",
    "earliest_by_day",
    "filter_current_day",
    "filter_pruned_range",
    "filter_series_since",
    "filter_trailing_days",
    "filter_trailing_months",
    "first_in_order_by_day",
    "first_per_key",
    "join_on_date",
    "join_series_chain",
    "latest_per_key",
    "pct_change_year_ago",
    "resample_monthly",
    "row_count",
    "sum_by_day",
]
