"""Distinct senders of the second chain over any span of days, from stored daily summaries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.time import utc_date
from seriesmart.sinks.tables import replace_table, scratch_path
from seriesmart.sources.tables import read_table

SUMMARY_LG_K = 13
"""2^13 registers a day: a span's estimate is off by 1.2% as a rule, and a summary takes 8 KB at most."""

TRAILING_SPANS = {"senders_7": 7, "senders_30": 30, "senders_365": 365}


def daily_sender_summaries(chain_txns: DataFrame, lg_k: int = SUMMARY_LG_K) -> DataFrame:
    """One mergeable summary of the sending addresses, whatever their case, for each day with transactions."""
    return chain_txns.groupBy(utc_date("block_timestamp").alias("day")).agg(
        F.hll_sketch_agg(F.lower("from_address"), lg_k).alias("senders"))


def senders_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One row with the estimated number of distinct senders on the days from ``first`` to ``last``."""
    span = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return span.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("senders")), F.lit(0)).alias("senders"))


def _joined_with_earlier(summaries: DataFrame, days: int) -> DataFrame:
    """Each day's summary together with that of ``days`` days before."""
    here_and_later = F.explode(F.array(F.col("day"), F.date_add("day", days)))
    return summaries.select(here_and_later.alias("day"), "senders").groupBy("day").agg(
        F.hll_union_agg("senders").alias("senders"))


def trailing_senders(summaries: DataFrame, spans: Mapping[str, int] = TRAILING_SPANS) -> DataFrame:
    """For every day of the history, the estimated distinct senders in the spans of days that end with it.

    Merging a summary twice changes nothing, so any span is the union of two that overlap and whose length
    is a power of two; those are made by doubling. A year takes nine merges a day instead of 365.
    """
    ends = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    result = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    doubled, length = summaries, 1
    for name, days in sorted(spans.items(), key=lambda span: span[1]):
        while 2 * length <= days:
            doubled, length = _joined_with_earlier(doubled, length), 2 * length
        whole = doubled if length == days else _joined_with_earlier(doubled, days - length)
        counts = whole.select("day", F.hll_sketch_estimate("senders").alias(name))
        result = result.join(counts, "day", "left").fillna(0, [name])
    return result.select("day", *spans)


def active_senders_trailing_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries and read every span from them."""
    path = f"{scratch_path(spark, 'daily_senders')}/table"
    replace_table(daily_sender_summaries(read_table(spark, root, "chain_txns")), path)
    return trailing_senders(spark.read.schema("day DATE, senders BINARY").parquet(path))
