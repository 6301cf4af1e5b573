"""Command line: run refresh jobs, or write one report, against a folder of tables.

    python -m seriesmart refresh --tables /data/tables --warehouse /data/warehouse --as-of 2025-04-18T12:00:00
    python -m seriesmart report daily_transactions --tables /data/tables --out /data/reports/daily_transactions

``refresh`` runs the named jobs in order (default: the four core tables), stops at the first failure
and prints the audit rows; the exit status is 1 when a job failed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from seriesmart.functions.time import as_of_utc
from seriesmart.plans import chain, economy, feeds, incidents, market, panels, refresh
from seriesmart.sources.tables import read_table

REPORTS = {
    "daily_transactions": (chain.daily_transactions, ["blocks"]),
    "blocks_daily_totals": (chain.blocks_daily_totals, ["blocks"]),
    "chain_daily_counts": (chain.chain_daily_counts, ["chain_txns"]),
    "monthly_incidents": (incidents.monthly_incidents, ["crimes"]),
    "daily_price": (market.daily_price, ["api_responses"]),
    "daily_price_all_coins": (market.daily_price_all_coins, ["api_responses"]),
    "monthly_inflation": (economy.monthly_inflation, ["api_responses"]),
    "yoy_change_all_series": (economy.yoy_change_all_series, ["econ_observations"]),
    "response_validation": (feeds.response_validation, ["api_responses"]),
    "feed_freshness": (feeds.feed_freshness, ["api_responses"]),
    "panel_with_index": (panels.panel_with_index, ["blocks", "api_responses", "index_bars"]),
    "panel_with_share_history": (panels.panel_with_share_history, ["blocks", "api_responses"]),
    "monthly_panel": (panels.monthly_panel, ["econ_observations", "crimes", "blocks", "price_ticks"]),
    "dashboard_feed": (panels.dashboard_feed, ["blocks", "api_responses", "crimes"]),
    "price_history": (market.price_history, ["api_responses"]),
    "price_gaps": (market.price_gaps, ["api_responses"]),
    "share_history": (market.share_history, ["api_responses"]),
    "daily_first_tick_all_series": (market.daily_first_tick_all_series, ["price_ticks"]),
    "monthly_means_all_series": (economy.monthly_means_all_series, ["econ_observations"]),
    "series_forecast": (economy.series_forecast, ["econ_observations"]),
    "observation_vintage_latest": (economy.observation_vintage_latest, ["econ_observations"]),
    "incidents_yoy_change": (incidents.incidents_yoy_change, ["crimes"]),
    "approx_daily_active_senders": (chain.approx_daily_active_senders, ["chain_txns"]),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="seriesmart")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("refresh", help="replace tables and append their audit rows")
    run.add_argument("--tables", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--as-of", default=None, help="UTC instant, ISO 8601; default: now")
    run.add_argument("--jobs", default=",".join(refresh.REFRESH_ORDER))
    one = commands.add_parser("report", help="write one report as Parquet")
    one.add_argument("name", choices=sorted(REPORTS))
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--as-of", default=None, help="UTC instant, ISO 8601; default: the reports' default")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("seriesmart").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "refresh":
        names = [n for n in args.jobs.split(",") if n]
        audit = refresh.refresh(spark, args.tables, args.warehouse, names, args.as_of)
        rows = audit.collect()
        for row in rows:
            print(row.job, row.status, row.rows_loaded, row.bytes_scanned, row.finished_at, sep="\t")
        return 0 if all(r.status == "ok" for r in rows) else 1
    build, tables = REPORTS[args.name]
    options = {}
    if args.as_of is not None and "as_of" in inspect.signature(build).parameters:
        options["as_of"] = as_of_utc(args.as_of)
    frames = [read_table(spark, args.tables, t) for t in tables]
    build(*frames, **options).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
