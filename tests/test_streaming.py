"""Streams equal the batch reports however the files are split, including after a restart."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_for
from seriesmart.plans import chain, feeds, incidents, market
from seriesmart.sources.tables import read_table
from seriesmart.streaming import (
    read_stream,
    start_chain_daily_count_stream,
    start_clean_blocks_stream,
    start_clean_transactions_stream,
    start_daily_first_tick_stream,
    start_daily_transactions_stream,
    start_incidents_monthly_stream,
    start_price_history_stream,
    start_responses_ingest,
)
from seriesmart.streaming.ingest import read_ingested, start_audited_blocks_stream
from seriesmart.streaming.panel import PANEL_SOURCES, start_daily_panel_streams
from seriesmart.streaming.reports import DAILY_PANEL_SQL


def land_in_chunks(table, order_col, folder, chunks):
    """Write the table as ``chunks`` files in ``order_col`` order, oldest first."""
    ranked = table.withColumn("__chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(1, chunks + 1):
        ranked.where(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.mode("append").parquet(folder)


def run_in_two_parts(spark, table, order_col, scratch, start, chunks=6):
    """Stream the first half of the files, stop, land the rest and restart from the checkpoint."""
    ranked = table.withColumn("__chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    landing, target, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    for part in (range(1, chunks // 2 + 1), range(chunks // 2 + 1, chunks + 1)):
        for i in part:
            ranked.where(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.mode("append").parquet(landing)
        start(read_stream(spark, landing, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    return target


def test_daily_transactions_stream_equals_batch(spark, sf001, scratch):
    blocks = read_table(spark, sf001, "blocks")
    target = run_in_two_parts(spark, blocks, "loaded_at", scratch, start_daily_transactions_stream)
    assert_same_rows(spark.read.parquet(target).collect(), chain.daily_transactions(blocks).collect())


def test_chain_daily_count_stream_equals_batch(spark, sf001, scratch):
    txns = read_table(spark, sf001, "chain_txns")
    target = run_in_two_parts(spark, txns, "block_number", scratch, start_chain_daily_count_stream)
    assert_same_rows(spark.read.parquet(target).collect(), chain.chain_daily_counts(txns).collect())


def test_incidents_stream_rewrites_touched_months_to_the_batch_result(spark, sf001, scratch):
    crimes = read_table(spark, sf001, "crimes")
    target = run_in_two_parts(spark, crimes, "timestamp", scratch, start_incidents_monthly_stream)
    got = spark.read.parquet(target).select("month", "total_crimes")
    assert_same_rows(got.collect(), incidents.monthly_incidents(crimes).collect())


def test_first_tick_stream_takes_late_ticks(spark, sf001, scratch):
    ticks = read_table(spark, sf001, "price_ticks")
    target = run_in_two_parts(spark, ticks, "tick_id", scratch, start_daily_first_tick_stream)
    got = spark.read.parquet(target).select("series_id", "day", "first_ts", "price", "ticks")
    assert_same_rows(got.collect(), market.daily_first_tick_all_series(ticks).collect())


def test_price_history_stream_equals_one_merge(spark, sf001, scratch):
    responses = read_table(spark, sf001, "api_responses")
    target = run_in_two_parts(spark, responses, "response_id", scratch, start_price_history_stream)
    got = spark.read.parquet(target).select("series_id", "date", "price", "response_id", "fetched_at")
    assert_same_rows(got.collect(), market.price_history(responses).collect())


def test_ingest_routes_each_response_once(spark, sf001, scratch):
    responses = read_table(spark, sf001, "api_responses")

    def start(stream, target, checkpoint):
        return start_responses_ingest(stream, f"{target}/accepted", f"{target}/rejects", checkpoint)

    target = run_in_two_parts(spark, responses, "response_id", scratch, start)
    accepted = read_ingested(spark, f"{target}/accepted")
    rejects = read_ingested(spark, f"{target}/rejects")
    verdicts = feeds.response_validation(responses)
    assert accepted.count() + rejects.count() == responses.count()
    assert {r[0] for r in accepted.select("response_id").collect()} == {
        r[0] for r in verdicts.where(F.col("verdict") == "ok").select("response_id").collect()}
    assert_same_rows(rejects.select("response_id", "verdict").collect(),
                     verdicts.where(F.col("verdict") != "ok").select("response_id", "verdict").collect())


def test_clean_tables_stream_equal_one_dedup(spark, sf001, scratch):
    blocks = read_table(spark, sf001, "blocks")
    target = run_in_two_parts(spark, blocks, "loaded_at", f"{scratch}/b", start_clean_blocks_stream)
    stored = spark.read.parquet(target).select(*blocks.columns)
    assert_same_rows(stored.collect(), chain.blocks_dedup(blocks).collect())
    txns = read_table(spark, sf001, "chain_txns")
    ttarget = run_in_two_parts(spark, txns, "block_number", f"{scratch}/t", start_clean_transactions_stream)
    assert spark.read.parquet(ttarget).count() == txns.select("tx_hash").distinct().count()


def test_stream_can_start_on_an_empty_landing_folder(spark, sf001, scratch):
    import os

    blocks = read_table(spark, sf001, "blocks")
    landing = f"{scratch}/empty-landing"
    os.makedirs(landing)
    stream = read_stream(spark, landing, schema=blocks.schema)
    start_daily_transactions_stream(stream, f"{scratch}/t", f"{scratch}/c").awaitTermination()
    land_in_chunks(blocks, "loaded_at", landing, 2)
    start_daily_transactions_stream(read_stream(spark, landing, schema=blocks.schema), f"{scratch}/t",
                                    f"{scratch}/c").awaitTermination()
    assert_same_rows(spark.read.parquet(f"{scratch}/t").collect(), chain.daily_transactions(blocks).collect())


def test_incidents_stream_leaves_untouched_months_alone(spark, sf001, scratch):
    import os

    from seriesmart.functions import month_start, utc_date

    crimes = read_table(spark, sf001, "crimes")
    ranked = crimes.withColumn("__half", F.ntile(2).over(Window.orderBy("timestamp")))
    landing, target, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"

    def files():
        return {d: sorted(os.listdir(f"{target}/{d}")) for d in os.listdir(target) if d.startswith("month=")}

    ranked.where("__half = 1").drop("__half").coalesce(1).write.parquet(landing, mode="append")
    start_incidents_monthly_stream(read_stream(spark, landing), target, checkpoint).awaitTermination()
    before = files()
    second = ranked.where("__half = 2").drop("__half")
    second.coalesce(1).write.parquet(landing, mode="append")
    start_incidents_monthly_stream(read_stream(spark, landing), target, checkpoint).awaitTermination()
    after = files()
    touched = {r[0] for r in second.select(month_start(utc_date(F.col("clearance_date")))).distinct().collect()}
    untouched = [d for d in before if d.removeprefix("month=") not in {str(m) for m in touched}
                 and not (d.endswith("__HIVE_DEFAULT_PARTITION__") and None in touched)]
    assert untouched, "the second half should leave some months alone"
    assert all(after[d] == before[d] for d in untouched)
    got = spark.read.parquet(target).select("month", "total_crimes")
    assert_same_rows(got.collect(), incidents.monthly_incidents(crimes).collect())


def test_stream_reports_over_an_empty_table(spark, sf001, scratch):
    from seriesmart.streaming import reports

    root = f"{scratch}/tables"
    for name in ["blocks", "chain_txns", "crimes", "price_ticks", "api_responses"]:
        read_table(spark, sf001, name).limit(0).write.parquet(f"{root}/{name}.parquet")
    for report in [reports.daily_transactions_stream_from_tables, reports.chain_daily_count_stream_from_tables,
                   reports.incidents_monthly_stream_from_tables, reports.daily_first_tick_stream_from_tables,
                   reports.responses_ingest_stream_from_tables, reports.price_history_upsert_from_tables]:
        assert report(spark, root).count() == 0


def test_daily_panel_takes_any_order_and_restarts(spark, sf001, scratch):
    """Newest rows land first, in two runs; the months of the second run are put together with the first's."""
    order = {"blocks": "timestamp", "chain_txns": "block_timestamp", "price_ticks": "ts", "index_bars": "bar_date"}
    halves = {}
    for name, column in order.items():
        table = read_table(spark, sf001, name)
        halves[name] = table.withColumn("half", F.ntile(2).over(Window.orderBy(F.col(column).desc(), *table.columns)))
    for half in (1, 2):
        for name in PANEL_SOURCES:
            halves[name].where(F.col("half") == half).drop("half").coalesce(2).write.mode("append").parquet(f"{scratch}/{name}")
        tables = {name: read_stream(spark, f"{scratch}/{name}", max_files_per_trigger=1) for name in PANEL_SOURCES}
        for query in start_daily_panel_streams(tables, f"{scratch}/panel", f"{scratch}/parts", f"{scratch}/checkpoint"):
            query.awaitTermination()
    panel = spark.read.parquet(f"{scratch}/panel").select("day", "total_transactions", "chain_transactions", "price", "close")
    assert_same_rows(panel.collect(), duck_for(sf001).execute(DAILY_PANEL_SQL).fetchall())


def test_a_replayed_delivery_is_neither_loaded_nor_audited_twice(spark, sf001, scratch):
    """Streams three deliveries, forgets that the last was finished, and streams again."""
    blocks = read_table(spark, sf001, "blocks").limit(300)
    third = F.ntile(3).over(Window.orderBy("loaded_at", "block_hash"))
    parts = blocks.withColumn("part", third)
    for part in (1, 2, 3):
        delivery = parts.where(F.col("part") == part).drop("part")
        again = delivery.limit(7) if part == 1 else parts.where("part = 1").drop("part").limit(4)
        delivery.unionByName(again).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")

    def run():
        deliveries = read_stream(spark, f"{scratch}/landed", max_files_per_trigger=1, schema=blocks.schema)
        start_audited_blocks_stream(deliveries, f"{scratch}/clean", f"{scratch}/audit", f"{scratch}/checkpoint").awaitTermination()
        return [tuple(r) for r in read_ingested(spark, f"{scratch}/audit").orderBy("delivery", "rows_read", "rows_new").collect()]

    first = run()
    os.remove(f"{scratch}/checkpoint/commits/2")
    os.remove(f"{scratch}/checkpoint/commits/.2.crc")
    assert run() == first and len(first) == 3
    clean = read_ingested(spark, f"{scratch}/clean")
    assert clean.count() == clean.select("block_hash").distinct().count() == chain.blocks_dedup(blocks).count()
    assert sum(r[1] for r in first) == blocks.count() + 15 and sum(r[2] for r in first) == clean.count()
