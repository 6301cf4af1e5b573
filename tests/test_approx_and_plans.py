"""Sketch accuracy against exact answers, and the shape of the physical plans."""

from pyspark.sql import functions as F

from seriesmart.functions import month_start, utc_date
from seriesmart.plans import chain, economy, market, panels
from seriesmart.sources.tables import read_table


def test_active_senders_within_the_allowed_error(spark, sf001):
    txns = read_table(spark, sf001, "chain_txns")
    approx = chain.approx_daily_active_senders(txns)
    exact = txns.groupBy(utc_date(F.col("block_timestamp")).alias("day")).agg(
        F.countDistinct(F.lower("from_address")).alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, "day").collect()
    assert len(rows) == exact.count() == approx.count()
    errors = [abs(r.active_senders - r.exact) / r.exact for r in rows]
    assert all(r.transactions == r.n for r in rows)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_tick_quantiles_hit_their_ranks(spark, sf001):
    ticks = read_table(spark, sf001, "price_ticks")
    q = market.approx_monthly_tick_quantiles(ticks)
    keyed = ticks.where(F.col("price").isNotNull()).withColumn("month", month_start(utc_date(F.col("ts"))))
    joined = keyed.join(q, ["series_id", "month"])
    ranks = joined.groupBy("series_id", "month", "n_ticks", "p50", "p95").agg(
        F.sum((F.col("price") < F.col("p50")).cast("int")).alias("below50"),
        F.sum((F.col("price") <= F.col("p50")).cast("int")).alias("upto50"),
        F.sum((F.col("price") < F.col("p95")).cast("int")).alias("below95"),
        F.sum((F.col("price") <= F.col("p95")).cast("int")).alias("upto95"),
        F.count(F.lit(1)).alias("n"))
    for r in ranks.collect():
        assert r.n == r.n_ticks
        for p, below, upto in [(0.5, r.below50, r.upto50), (0.95, r.below95, r.upto95)]:
            slack = 0.01 * r.n + 1
            assert below <= p * r.n + slack and upto >= p * r.n - slack


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(chain.daily_transactions(read_table(spark, sf001, "blocks")))
    assert "PushedFilters: [IsNotNull(timestamp_month), GreaterThanOrEqual(timestamp_month,2024-04-01)]" in plan
    assert "ReadSchema: struct<timestamp:timestamp,timestamp_month:date,transaction_count:bigint>" in plan
    trailing = plan_of(market.daily_price_from_ticks(read_table(spark, sf001, "price_ticks")))
    assert "EqualTo(series_id,bitcoin/usd)" in trailing and "GreaterThanOrEqual(ts," in trailing


def test_today_only_sides_are_broadcast(spark, sf001):
    frame = panels.panel_with_snapshots(read_table(spark, sf001, "blocks"), read_table(spark, sf001, "api_responses"),
                                        read_table(spark, sf001, "chain_txns"))
    assert plan_of(frame).count("BroadcastExchange") >= 2


def test_every_shuffle_of_the_monthly_means_is_pre_aggregated(spark, sf001):
    frame = economy.monthly_means_all_series(read_table(spark, sf001, "econ_observations"))
    plan = plan_of(frame)
    assert plan.count("Exchange hashpartitioning") == 2 and "RoundRobinPartitioning" not in plan
    assert plan.count("HashAggregate") == 4 and "partial_avg" in plan


def test_no_plan_runs_python_per_row(spark, sf001):
    frames = [
        chain.daily_transactions(read_table(spark, sf001, "blocks")),
        market.daily_price_all_coins(read_table(spark, sf001, "api_responses")),
        economy.yoy_change_all_series(read_table(spark, sf001, "econ_observations")),
        panels.panel_with_index(read_table(spark, sf001, "blocks"), read_table(spark, sf001, "api_responses"),
                                read_table(spark, sf001, "index_bars")),
    ]
    for frame in frames:
        plan = plan_of(frame)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
