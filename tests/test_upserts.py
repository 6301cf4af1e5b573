"""Keyed merges: split merges equal one merge, and merging again changes nothing."""

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from seriesmart.plans import chain, economy, incidents, market, upserts
from seriesmart.session import apply_large_input_conf, shuffle_partitions_for
from seriesmart.sources.tables import read_table


def halves(frame, col):
    """Split rows at the median of a column: the older half and the newer half."""
    kind = frame.schema[col].dataType.simpleString()
    number = F.unix_date(F.col(col)) if kind == "date" else F.unix_micros(F.col(col)) if kind == "timestamp" else F.col(col)
    cut = frame.select(F.percentile_approx(number, 0.5)).first()[0]
    return frame.where(number <= cut), frame.where(number > cut)


def test_share_history_merge_is_order_free_and_idempotent(spark, sf001, scratch):
    responses = read_table(spark, sf001, "api_responses")
    early, late = halves(responses, "response_id")
    for first, second in [(early, late), (late, early)]:
        path = f"{scratch}/{len(first.collect())}"
        upserts.merge_share_history(spark, path, first)
        upserts.merge_share_history(spark, path, second)
        upserts.merge_share_history(spark, path, second)
        got = spark.read.parquet(path).select("date", "btc_dominance", "usdt_dominance", "response_id")
        assert_same_rows(got.collect(), market.share_history(responses).collect())


def test_newer_vintages_replace_older_ones_only(spark, sf001, scratch):
    observations = read_table(spark, sf001, "econ_observations")
    old, new = halves(observations, "realtime_start")
    path = f"{scratch}/vintages"
    upserts.merge_vintages(spark, path, new)
    upserts.merge_vintages(spark, path, old)
    assert_same_rows(spark.read.parquet(path).collect(), economy.observation_vintage_latest(observations).collect())


def test_insert_only_tables_equal_one_run(spark, sf001, scratch):
    blocks = read_table(spark, sf001, "blocks")
    first, second = halves(blocks, "loaded_at")
    path = f"{scratch}/blocks"
    upserts.insert_blocks(spark, path, first)
    upserts.insert_blocks(spark, path, second)
    assert upserts.insert_blocks(spark, path, blocks) == 0
    assert_same_rows(spark.read.parquet(path).select(*blocks.columns).collect(), chain.blocks_dedup(blocks).collect())

    txns = read_table(spark, sf001, "chain_txns")
    a, b = halves(txns, "block_number")
    tpath = f"{scratch}/txns"
    upserts.insert_transactions(spark, tpath, a)
    upserts.insert_transactions(spark, tpath, b)
    assert upserts.insert_transactions(spark, tpath, txns) == 0
    assert spark.read.parquet(tpath).count() == txns.select("tx_hash").distinct().count()

    crimes = read_table(spark, sf001, "crimes")
    c1, c2 = halves(crimes, "timestamp")
    cpath = f"{scratch}/crimes"
    upserts.insert_incidents(spark, cpath, c1)
    upserts.insert_incidents(spark, cpath, c2)
    assert upserts.insert_incidents(spark, cpath, crimes) == 0
    stored = spark.read.parquet(cpath).select(*incidents.INCIDENT_COLUMNS)
    assert_same_rows(stored.collect(), incidents.incidents_dedup(crimes).collect())


def test_large_input_settings(spark):
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409600
    assert shuffle_partitions_for(10) == 200
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_large_input_conf(spark)
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_incremental_merges_scan_only_touched_partitions(spark, sf001, scratch):
    from seriesmart.sinks.tables import _touched

    blocks = read_table(spark, sf001, "blocks")
    path = f"{scratch}/clean"
    upserts.insert_blocks(spark, path, blocks)
    batch = chain.blocks_dedup(blocks.where(F.col("timestamp_month") == F.lit("2025-03-01").cast("date")))
    plan = _touched(spark, path, batch, "timestamp_month")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(timestamp_month" in plan and "2025-03-01" in plan
