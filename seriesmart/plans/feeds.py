"""Checks over the stored feed responses: which are usable, and the newest usable per series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.time import DEFAULT_AS_OF, timestamp_literal, today_of, utc_date
from seriesmart.sinks.routing import read_routed, write_routed
from seriesmart.sinks.tables import scratch_path
from seriesmart.sources.responses import (
    RESPONSE_COLUMNS,
    latest_usable_responses,
    read_response_lines,
    validate_responses,
)
from seriesmart.sources.tables import read_table

# Reference SQL of the verdicts, shared by the feed reports.
VERDICT_SQL = """
SELECT response_id, source, series_id, endpoint, fetched_at, status, body,
  CASE WHEN status >= 400 THEN 'http_error'
       WHEN status <> 200 OR body IS NULL OR body = '' THEN 'no_content'
       WHEN NOT json_valid(body) THEN 'bad_json'
       WHEN coalesce(json_type(CASE source WHEN 'market_chart' THEN json_extract(body, '$.prices')
                                          WHEN 'series_observations' THEN json_extract(body, '$.observations')
                                          WHEN 'global' THEN json_extract(body, '$.data') END), 'NULL') = 'NULL'
            THEN 'missing_key'
       ELSE 'ok' END AS verdict
FROM api_responses
"""

LATEST_USABLE_SQL = f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source, series_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM ({VERDICT_SQL}) v
  WHERE verdict = 'ok' AND fetched_at <= TIMESTAMPTZ '2025-04-18 12:00:00+00'
) WHERE rn = 1
"""


# ---------------------------------------------------------------- response checks


def response_validation(responses: DataFrame) -> DataFrame:
    """Every response with its verdict: 'ok' or the first reason it is unusable."""
    return validate_responses(responses).select("response_id", "source", "series_id", "fetched_at", "status", "verdict")


def quarantine_responses(responses: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store the responses with their verdicts, usable ones and rejects apart; returns both as stored.

    Every body is parsed once. Reports decode the usable side.
    """
    spark, validated = responses.sparkSession, validate_responses(responses)
    schema = write_routed(validated, path, F.col("verdict") == "ok")
    return read_routed(spark, path, schema, usable=True), read_routed(spark, path, schema, usable=False)


def response_validation_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Route the stored responses into a new folder and return all verdicts; the rejects stay there."""
    usable, rejects = quarantine_responses(
        read_table(spark, root, "api_responses"), f"{scratch_path(spark, 'response_validation')}/responses")
    columns = ["response_id", "source", "series_id", "fetched_at", "status", "verdict"]
    return usable.select(*columns).unionByName(rejects.select(*columns))


def load_response_files(spark: SparkSession, files: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Load landed envelope files; returns the responses and the broken lines, as stored under ``path``.

    A line that is not one complete envelope never stops the load and gives no response: it goes, with its
    text and file, to the rejects. Whether a response itself is usable is for the validation to say.
    """
    lines = read_response_lines(spark, files)
    schema = write_routed(lines, path, F.col("broken_line").isNull())
    loaded = read_routed(spark, path, schema, usable=True).select(*RESPONSE_COLUMNS)
    return loaded, read_routed(spark, path, schema, usable=False).select("file", "broken_line")


RESPONSE_VALIDATION_SQL = f"""
SELECT response_id, source, series_id, fetched_at, status, verdict FROM ({VERDICT_SQL})
"""


def latest_responses(responses: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per (source, series_id), the newest usable response fetched at or before ``as_of``."""
    return latest_usable_responses(responses, as_of).select("source", "series_id", "response_id", "fetched_at")


def latest_responses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return latest_responses(read_table(spark, root, "api_responses"))


LATEST_RESPONSES_SQL = f"SELECT source, series_id, response_id, fetched_at FROM ({LATEST_USABLE_SQL})"


ACCEPTED_RESPONSES_SQL = f"""
SELECT response_id, source, series_id, endpoint, fetched_at, status, body FROM ({VERDICT_SQL}) WHERE verdict = 'ok'
"""


def feed_freshness(responses: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per source and series, how current the stored feed is at ``as_of``.

    ``fetches`` and ``usable`` count the responses fetched at or before ``as_of`` and the ok ones;
    ``last_fetched_at`` and ``last_usable_at`` are the newest of each, and ``days_since_usable`` is
    the number of UTC days from the newest usable fetch to today (NULL when none is usable). A feed
    whose fetches keep failing shows a growing gap between the two timestamps.
    """
    today = today_of(as_of)
    fetched = validate_responses(responses.where(F.col("fetched_at") <= timestamp_literal(as_of)))
    ok = F.col("verdict") == "ok"
    summary = fetched.groupBy("source", "series_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(ok, F.lit(1))).alias("usable"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_usable_at"),
    )
    return summary.withColumn(
        "days_since_usable", F.datediff(F.lit(today), utc_date(F.col("last_usable_at"))))


def feed_freshness_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return feed_freshness(read_table(spark, root, "api_responses"))


FEED_FRESHNESS_SQL = f"""
SELECT source, series_id, COUNT(*) AS fetches, COUNT(CASE WHEN verdict = 'ok' THEN 1 END) AS usable,
       MAX(fetched_at) AS last_fetched_at, MAX(CASE WHEN verdict = 'ok' THEN fetched_at END) AS last_usable_at,
       CAST(DATE '2025-04-18' - CAST(timezone('UTC', MAX(CASE WHEN verdict = 'ok' THEN fetched_at END)) AS DATE) AS INTEGER)
         AS days_since_usable
FROM ({VERDICT_SQL})
WHERE fetched_at <= TIMESTAMPTZ '2025-04-18 12:00:00+00'
GROUP BY 1, 2
"""
