"""Every batch report runs over empty tables; only the inflation refresh refuses to run without a response."""

import pytest
from pyspark.errors import PySparkException

from seriesmart.plans import chain, economy, feeds, incidents, market, panels
from seriesmart.sources import read_table
from tests.helpers import TABLES

REPORTS = [
    chain.daily_transactions_from_tables, chain.daily_transactions_trailing_days_from_tables,
    chain.blocks_daily_totals_from_tables, chain.blocks_monthly_totals_from_tables,
    chain.transactions_yoy_change_from_tables, chain.blocks_dedup_from_tables, chain.chain_daily_counts_from_tables,
    chain.today_chain_count_from_tables, chain.panel_two_chains_from_tables, chain.two_chain_daily_panel_from_tables,
    chain.chain_txns_dedup_from_tables, chain.approx_daily_active_senders_from_tables,
    feeds.response_validation_from_tables, feeds.latest_responses_from_tables, feeds.feed_freshness_from_tables,
    market.daily_price_from_tables, market.price_pairs_decoded_from_tables, market.daily_price_all_coins_from_tables,
    market.price_history_from_tables, market.price_gaps_from_tables, market.share_snapshots_from_tables,
    market.share_history_from_tables, market.daily_first_tick_all_series_from_tables,
    market.daily_price_from_ticks_from_tables, market.price_monthly_yoy_from_tables,
    market.approx_monthly_tick_quantiles_from_tables, economy.observations_decoded_from_tables,
    economy.monthly_inflation_all_series_from_tables, economy.observation_vintage_latest_from_tables,
    economy.monthly_means_all_series_from_tables, economy.yoy_change_all_series_from_tables,
    economy.monthly_inflation_from_levels_from_tables, incidents.monthly_incidents_from_tables,
    incidents.incidents_yoy_change_from_tables, incidents.incidents_dedup_from_tables,
    incidents.head_incidents_from_tables, panels.panel_with_index_from_tables, panels.panel_with_snapshots_from_tables,
    panels.panel_with_share_history_from_tables, panels.monthly_panel_from_tables, panels.panel_all_coins_from_tables,
    panels.coins_with_index_from_tables, panels.index_bars_trailing_year_from_tables, panels.dashboard_feed_from_tables,
]


@pytest.fixture(scope="module")
def empty_root(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_table(spark, sf001, name).limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__.removesuffix("_from_tables") for r in REPORTS])
def test_report_over_empty_tables_is_empty(spark, empty_root, report):
    assert report(spark, empty_root).count() == 0


def test_inflation_fails_without_a_stored_response(spark, empty_root):
    with pytest.raises(PySparkException):
        economy.monthly_inflation_from_tables(spark, empty_root).count()
