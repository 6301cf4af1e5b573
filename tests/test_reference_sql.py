"""Each report against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from tests.helpers import assert_same_rows, data_root, duck_for
from seriesmart.plans import as_published, chain, economy, feeds, incidents, market, near_repeats, panels, upserts, versions
from seriesmart.streaming import reports as streams

CASES = [
    (chain.daily_transactions_from_tables, chain.DAILY_TRANSACTIONS_SQL),
    (chain.daily_transactions_trailing_days_from_tables, chain.DAILY_TRANSACTIONS_TRAILING_DAYS_SQL),
    (chain.blocks_daily_totals_from_tables, chain.BLOCKS_DAILY_TOTALS_SQL),
    (chain.blocks_monthly_totals_from_tables, chain.BLOCKS_MONTHLY_TOTALS_SQL),
    (chain.transactions_yoy_change_from_tables, chain.TRANSACTIONS_YOY_CHANGE_SQL),
    (chain.blocks_dedup_from_tables, chain.BLOCKS_DEDUP_SQL),
    (chain.chain_daily_counts_from_tables, chain.CHAIN_DAILY_COUNTS_SQL),
    (chain.today_chain_count_from_tables, chain.TODAY_CHAIN_COUNT_SQL),
    (chain.panel_two_chains_from_tables, chain.PANEL_TWO_CHAINS_SQL),
    (chain.two_chain_daily_panel_from_tables, chain.TWO_CHAIN_DAILY_PANEL_SQL),
    (chain.chain_txns_dedup_from_tables, chain.CHAIN_TXNS_DEDUP_SQL),
    (feeds.response_validation_from_tables, feeds.RESPONSE_VALIDATION_SQL),
    (feeds.latest_responses_from_tables, feeds.LATEST_RESPONSES_SQL),
    (feeds.feed_freshness_from_tables, feeds.FEED_FRESHNESS_SQL),
    (market.price_gaps_from_tables, market.PRICE_GAPS_SQL),
    (market.daily_price_from_tables, market.DAILY_PRICE_SQL),
    (market.price_pairs_decoded_from_tables, market.PRICE_PAIRS_DECODED_SQL),
    (market.daily_price_all_coins_from_tables, market.DAILY_PRICE_ALL_COINS_SQL),
    (market.price_history_from_tables, market.PRICE_HISTORY_SQL),
    (market.share_snapshots_from_tables, market.SHARE_SNAPSHOTS_SQL),
    (market.share_history_from_tables, market.SHARE_HISTORY_SQL),
    (market.daily_first_tick_all_series_from_tables, market.DAILY_FIRST_TICK_ALL_SERIES_SQL),
    (market.daily_price_from_ticks_from_tables, market.DAILY_PRICE_FROM_TICKS_SQL),
    (market.price_monthly_yoy_from_tables, market.PRICE_MONTHLY_YOY_SQL),
    (economy.monthly_inflation_from_tables, economy.MONTHLY_INFLATION_SQL),
    (economy.observations_decoded_from_tables, economy.OBSERVATIONS_DECODED_SQL),
    (economy.monthly_inflation_all_series_from_tables, economy.MONTHLY_INFLATION_ALL_SERIES_SQL),
    (economy.observation_vintage_latest_from_tables, economy.OBSERVATION_VINTAGE_LATEST_SQL),
    (economy.monthly_means_all_series_from_tables, economy.MONTHLY_MEANS_ALL_SERIES_SQL),
    (economy.yoy_change_all_series_from_tables, economy.YOY_CHANGE_ALL_SERIES_SQL),
    (economy.monthly_inflation_from_levels_from_tables, economy.MONTHLY_INFLATION_FROM_LEVELS_SQL),
    (incidents.monthly_incidents_from_tables, incidents.MONTHLY_INCIDENTS_SQL),
    (incidents.incidents_yoy_change_from_tables, incidents.INCIDENTS_YOY_CHANGE_SQL),
    (incidents.incidents_dedup_from_tables, incidents.INCIDENTS_DEDUP_SQL),
    (incidents.head_incidents_from_tables, incidents.HEAD_INCIDENTS_SQL),
    (panels.panel_with_index_from_tables, panels.PANEL_WITH_INDEX_SQL),
    (panels.panel_with_snapshots_from_tables, panels.PANEL_WITH_SNAPSHOTS_SQL),
    (panels.panel_with_share_history_from_tables, panels.PANEL_WITH_SHARE_HISTORY_SQL),
    (panels.monthly_panel_from_tables, panels.MONTHLY_PANEL_SQL),
    (panels.panel_all_coins_from_tables, panels.PANEL_ALL_COINS_SQL),
    (panels.coins_with_index_from_tables, panels.COINS_WITH_INDEX_SQL),
    (panels.index_bars_trailing_year_from_tables, panels.INDEX_BARS_TRAILING_YEAR_SQL),
    (panels.dashboard_feed_from_tables, panels.DASHBOARD_FEED_SQL),
    (upserts.share_history_upsert_from_tables, market.SHARE_HISTORY_SQL),
    (incidents.sql_district_trend_from_tables, incidents.SQL_DISTRICT_TREND_SQL),
    (near_repeats.incident_near_repeats_from_tables, near_repeats.INCIDENT_NEAR_REPEATS_SQL),
    (as_published.yoy_as_published_from_tables, as_published.YOY_AS_PUBLISHED_SQL),
    (versions.report_versions_from_tables, versions.REPORT_VERSIONS_SQL),
    (streams.daily_panel_stream_from_tables, streams.DAILY_PANEL_SQL),
    (streams.daily_transactions_stream_from_tables, chain.DAILY_TRANSACTIONS_SQL),
    (streams.chain_daily_count_stream_from_tables, chain.CHAIN_DAILY_COUNTS_SQL),
    (streams.incidents_monthly_stream_from_tables, incidents.MONTHLY_INCIDENTS_SQL),
    (streams.daily_first_tick_stream_from_tables, market.DAILY_FIRST_TICK_ALL_SERIES_SQL),
    (streams.responses_ingest_stream_from_tables, feeds.ACCEPTED_RESPONSES_SQL),
    (streams.price_history_upsert_from_tables, market.PRICE_HISTORY_SQL),
]

FOLDERS = ["sf0.01", "odd"]


def _root(folder: str) -> str:
    return f"{data_root().rstrip('/')}/{folder}"


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__.removesuffix("_from_tables") for c in CASES])
def test_report_matches_reference_sql(spark, folder, report, sql):
    root = _root(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    frame = report(spark, root)
    result = duck_for(root).execute(sql)
    assert frame.columns == [d[0] for d in result.description]
    assert_same_rows(frame.collect(), result.fetchall())
