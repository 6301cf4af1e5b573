"""Market series: stored market-chart and global responses, and raw price ticks.

Responses are validated and decoded by executors; the per-series pick of the newest usable
response is a two-phase aggregation. Price history and share history are keyed upserts whose result
is the same however the responses are split into merges.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.time import DEFAULT_AS_OF, date_text, month_start, timestamp_literal, utc_date
from seriesmart.operators.approx import approx_quantiles_by_group
from seriesmart.operators.change import pct_change_year_ago
from seriesmart.operators.filters import filter_series_since, filter_trailing_days
from seriesmart.operators.rollups import earliest_by_day, first_in_order_by_day
from seriesmart.plans.feeds import LATEST_USABLE_SQL, VERDICT_SQL
from seriesmart.sinks.schema import ColumnSpec
from seriesmart.sources.responses import (
    decode_price_pairs,
    decode_share_snapshot,
    latest_response,
    latest_usable_responses,
    validate_responses,
    with_document,
)
from seriesmart.sources.tables import read_table

PRICE_SERIES = "bitcoin/usd"

DAILY_PRICE_COLUMNS = [
    ColumnSpec("timestamp", "string", "UTC day of the price, as YYYY-MM-DD"),
    ColumnSpec("price", "double", "The day's first price in the response"),
]


def price_pairs_sql(responses_sql: str) -> str:
    """Reference SQL flattening the price pairs of the responses a subquery selects."""
    return f"""
SELECT response_id, series_id, fetched_at, i - 1 AS pos,
       epoch_ms(CAST(pairs[i][1] AS BIGINT)) AS ts,
       CAST(epoch_ms(CAST(pairs[i][1] AS BIGINT)) AS DATE) AS day,
       pairs[i][2] AS price
FROM (
  SELECT *, unnest(generate_series(1, len(pairs))) AS i FROM (
    SELECT response_id, series_id, fetched_at,
           CAST(json_transform(json_extract(body, '$.prices'), '[["DOUBLE"]]') AS DOUBLE[][]) AS pairs
    FROM ({responses_sql}) r
  ) WHERE len(pairs) > 0
)
"""


# ---------------------------------------------------------------- prices from responses


def daily_price(responses: DataFrame, as_of: datetime = DEFAULT_AS_OF, series_id: str = PRICE_SERIES) -> DataFrame:
    """One price per UTC day from the newest market-chart response of a coin pair.

    The newest response is taken whatever its status. Evaluating the result fails when that
    response has status 400 or more or a body that is not valid JSON; a body without ``prices``
    gives no rows. Per day the first pair in array order wins, even with a NULL price.
    """
    pairs = price_pairs_of_latest(responses, as_of, series_id)
    firsts = first_in_order_by_day(pairs, "day", "pos", "price")
    return firsts.select(date_text("day").alias("timestamp"), "price")


def price_pairs_of_latest(responses: DataFrame, as_of: datetime, series_id: str = PRICE_SERIES) -> DataFrame:
    """Every pair of the newest response of a series, failing on an error status or bad JSON."""
    picked = latest_response(responses, "market_chart", series_id, as_of)
    unusable = (F.col("status") >= 400) | F.col("document").isNull()
    failure = F.raise_error(F.concat(
        F.lit("newest market_chart response for " + series_id + " is unusable: response "),
        F.col("response_id").cast("string"), F.lit(", status "), F.col("status").cast("string"),
    ))
    checked = picked.withColumn("document", F.when(unusable, failure.cast("variant")).otherwise(F.col("document")))
    return decode_price_pairs(checked.select("response_id", "series_id", "fetched_at", "document"))


def daily_price_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return daily_price(read_table(spark, root, "api_responses"))


DAILY_PRICE_SQL = f"""
WITH pick AS (
  SELECT * FROM api_responses
  WHERE source = 'market_chart' AND series_id = 'bitcoin/usd' AND fetched_at <= TIMESTAMPTZ '2025-04-18 12:00:00+00'
  ORDER BY fetched_at DESC, response_id DESC LIMIT 1
), p AS ({price_pairs_sql("SELECT * FROM pick")})
SELECT CAST(day AS VARCHAR) AS "timestamp", price FROM (
  SELECT day, price, ROW_NUMBER() OVER (PARTITION BY day ORDER BY pos) AS rn FROM p
) WHERE rn = 1
"""


def price_pairs_decoded(responses: DataFrame) -> DataFrame:
    """Every pair of every usable market-chart response, with its array position."""
    usable = validate_responses(responses.where(F.col("source") == "market_chart"), keep_document=True)
    usable = usable.where(F.col("verdict") == "ok").select("response_id", "series_id", "fetched_at", "document")
    return decode_price_pairs(usable).select("response_id", "series_id", "fetched_at", "pos", "ts", "day", "price")


def price_pairs_decoded_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return price_pairs_decoded(read_table(spark, root, "api_responses"))


PRICE_PAIRS_DECODED_SQL = price_pairs_sql(f"SELECT * FROM ({VERDICT_SQL}) WHERE verdict = 'ok' AND source = 'market_chart'")


def daily_price_all_coins(responses: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One price per UTC day for every coin pair, each from its newest usable response."""
    latest = latest_usable_responses(responses, as_of, source="market_chart")
    pairs = decode_price_pairs(latest.select("response_id", "series_id", "fetched_at", "document"))
    firsts = pairs.groupBy("series_id", "day").agg(
        F.min_by(F.struct("price", "response_id", "fetched_at"), F.col("pos")).alias("first")
    )
    return firsts.select("series_id", F.col("day").alias("date"), "first.price", "first.response_id", "first.fetched_at")


def daily_price_all_coins_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return daily_price_all_coins(read_table(spark, root, "api_responses"))


DAILY_PRICE_ALL_COINS_SQL = f"""
WITH p AS ({price_pairs_sql(f"SELECT * FROM ({LATEST_USABLE_SQL}) WHERE source = 'market_chart'")})
SELECT series_id, day AS date, price, response_id, fetched_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id, day ORDER BY pos) AS rn FROM p
) WHERE rn = 1
"""


def price_offers(responses: DataFrame) -> DataFrame:
    """What each usable market-chart response says about each day: its first pair that day."""
    pairs = price_pairs_decoded(responses)
    return pairs.groupBy("series_id", F.col("day").alias("date"), "response_id", "fetched_at").agg(
        F.min_by(F.col("price"), F.col("pos")).alias("price")
    ).select("series_id", "date", "price", "response_id", "fetched_at")


def price_history(responses: DataFrame) -> DataFrame:
    """Full daily price history per coin pair: per day, the offer of the newest response.

    The newest is the latest ``fetched_at``, then the larger ``response_id``; within that response
    the day's first pair wins. One aggregation orders by all three, so the pick needs one shuffle.
    Days that no newer response covers keep their older value.
    """
    pairs = price_pairs_decoded(responses)
    best = pairs.groupBy("series_id", F.col("day").alias("date")).agg(
        F.max_by(F.struct("price", "response_id", "fetched_at"),
                 F.struct("fetched_at", "response_id", (-F.col("pos")).alias("first"))).alias("b")
    )
    return best.select("series_id", "date", "b.price", "b.response_id", "b.fetched_at")


def price_history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return price_history(read_table(spark, root, "api_responses"))


PRICE_HISTORY_SQL = f"""
WITH p AS ({PRICE_PAIRS_DECODED_SQL}),
offers AS (
  SELECT series_id, day AS date, price, response_id, fetched_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY response_id, day ORDER BY pos) AS rn FROM p
  ) WHERE rn = 1
)
SELECT series_id, date, price, response_id, fetched_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM offers
) WHERE rn = 1
"""


# ---------------------------------------------------------------- market shares


def share_snapshots(responses: DataFrame) -> DataFrame:
    """One share snapshot per global response with status 200 and a valid JSON body.

    A missing ``data`` object, map or key gives NULL shares; the row stays.
    """
    globals_ = with_document(responses.where((F.col("source") == "global") & (F.col("status") == 200)))
    parsed = decode_share_snapshot(globals_.where(F.col("document").isNotNull()))
    return parsed.select(
        "response_id", "fetched_at", date_text(utc_date(F.col("fetched_at"))).alias("date"),
        "btc_dominance", "usdt_dominance",
    )


def share_snapshots_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return share_snapshots(read_table(spark, root, "api_responses"))


def share_snapshots_sql(condition: str = "TRUE") -> str:
    """Reference SQL of the share snapshots among the responses meeting an extra condition."""
    return f"""
SELECT response_id, fetched_at, CAST(CAST(timezone('UTC', fetched_at) AS DATE) AS VARCHAR) AS date,
       TRY_CAST(json_extract_string(body, '$.data.market_cap_percentage.btc') AS DOUBLE) AS btc_dominance,
       TRY_CAST(json_extract_string(body, '$.data.market_cap_percentage.usdt') AS DOUBLE) AS usdt_dominance
FROM api_responses
WHERE source = 'global' AND status = 200 AND json_valid(body) AND {condition}
"""


SHARE_SNAPSHOTS_SQL = share_snapshots_sql()


def share_history(responses: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One share row per UTC day: the day's newest snapshot (larger response_id on ties)."""
    if as_of is not None:
        responses = responses.where(F.col("fetched_at") <= timestamp_literal(as_of))
    snaps = share_snapshots(responses).withColumn("date", F.col("date").cast("date"))
    best = snaps.groupBy("date").agg(
        F.max_by(F.struct("btc_dominance", "usdt_dominance", "response_id"),
                 F.struct("fetched_at", "response_id")).alias("b")
    )
    return best.select("date", "b.btc_dominance", "b.usdt_dominance", "b.response_id")


def share_history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return share_history(read_table(spark, root, "api_responses"))


def share_history_sql(condition: str = "TRUE") -> str:
    """Reference SQL of the share history over the responses meeting an extra condition."""
    return f"""
SELECT CAST(date AS DATE) AS date, btc_dominance, usdt_dominance, response_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM ({share_snapshots_sql(condition)})
) WHERE rn = 1
"""


SHARE_HISTORY_SQL = share_history_sql()


# ---------------------------------------------------------------- raw ticks


def daily_first_tick_all_series(ticks: DataFrame) -> DataFrame:
    """Per coin pair and UTC day: the earliest tick's time and price, and the day's tick count."""
    return earliest_by_day(ticks.select("series_id", "ts", "tick_id", "price"), "ts", "tick_id", "price",
                           keys=["series_id"])


def daily_first_tick_all_series_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return daily_first_tick_all_series(read_table(spark, root, "price_ticks"))


DAILY_FIRST_TICK_ALL_SERIES_SQL = """
SELECT series_id, day, first_ts, price, ticks FROM (
  SELECT series_id, CAST(timezone('UTC', ts) AS DATE) AS day, ts AS first_ts, price,
         COUNT(*) OVER (PARTITION BY series_id, CAST(timezone('UTC', ts) AS DATE)) AS ticks,
         ROW_NUMBER() OVER (PARTITION BY series_id, CAST(timezone('UTC', ts) AS DATE) ORDER BY ts, tick_id) AS rn
  FROM price_ticks
) WHERE rn = 1
"""


def daily_price_from_ticks(
    ticks: DataFrame, as_of: datetime = DEFAULT_AS_OF, series_id: str = PRICE_SERIES, days: int = 365
) -> DataFrame:
    """One price per UTC day of one coin pair over ``[as_of - days, as_of]``: the earliest tick."""
    kept = filter_trailing_days(filter_series_since(ticks, "series_id", series_id), "ts", as_of, days)
    firsts = earliest_by_day(kept.select("ts", "tick_id", "price"), "ts", "tick_id", "price")
    return firsts.select(date_text("day").alias("timestamp"), "price")


def daily_price_from_ticks_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return daily_price_from_ticks(read_table(spark, root, "price_ticks"))


DAILY_PRICE_FROM_TICKS_SQL = """
SELECT CAST(day AS VARCHAR) AS "timestamp", price FROM (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, price,
         ROW_NUMBER() OVER (PARTITION BY CAST(timezone('UTC', ts) AS DATE) ORDER BY ts, tick_id) AS rn
  FROM price_ticks
  WHERE series_id = 'bitcoin/usd'
    AND ts BETWEEN TIMESTAMPTZ '2024-04-18 12:00:00+00' AND TIMESTAMPTZ '2025-04-18 12:00:00+00'
) WHERE rn = 1
"""


def monthly_mean_price(ticks: DataFrame) -> DataFrame:
    """Per coin pair and month: mean of the non-NULL daily first prices and the number of days."""
    daily = daily_first_tick_all_series(ticks)
    return daily.groupBy("series_id", month_start("day").alias("month")).agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("days")
    )


def price_monthly_yoy(ticks: DataFrame) -> DataFrame:
    """Monthly mean of the daily first prices per coin pair, with year-on-year percent change."""
    return pct_change_year_ago(monthly_mean_price(ticks), "avg_price", keys=["series_id"])


def price_monthly_yoy_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return price_monthly_yoy(read_table(spark, root, "price_ticks"))


PRICE_MONTHLY_YOY_SQL = f"""
WITH m AS (
  SELECT series_id, CAST(date_trunc('month', day) AS DATE) AS month, AVG(price) AS avg_price, COUNT(*) AS days
  FROM ({DAILY_FIRST_TICK_ALL_SERIES_SQL}) GROUP BY 1, 2
)
SELECT a.series_id, a.month, a.avg_price, a.days,
       CASE WHEN b.avg_price <> 0 THEN 100.0 * (a.avg_price / b.avg_price - 1) END AS yoy
FROM m a LEFT JOIN m b ON b.series_id = a.series_id AND b.month = a.month - INTERVAL 12 MONTH
"""


def approx_monthly_tick_quantiles(ticks: DataFrame) -> DataFrame:
    """Per coin pair and UTC month: exact count of priced ticks and approximate p50 and p95."""
    return approx_quantiles_by_group(
        ticks.select("series_id", "ts", "price"),
        [F.col("series_id"), month_start(utc_date(F.col("ts"))).alias("month")],
        "price", [0.5, 0.95], ["p50", "p95"], count_name="n_ticks",
    )


def approx_monthly_tick_quantiles_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_monthly_tick_quantiles(read_table(spark, root, "price_ticks"))


def price_gaps(responses: DataFrame) -> DataFrame:
    """Per coin pair, the UTC days inside its price-history span that no usable response covers.

    The span runs from the pair's first to its last covered day. Each pair's calendar is generated
    from its own span (one row per day), then the covered days are removed with an anti-join.
    """
    history = price_history(responses).select("series_id", "date")
    spans = history.groupBy("series_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = spans.select("series_id", F.explode(F.sequence("first", "last")).alias("date"))
    return calendar.join(history, ["series_id", "date"], "left_anti")


def price_gaps_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return price_gaps(read_table(spark, root, "api_responses"))


PRICE_GAPS_SQL = f"""
WITH h AS (SELECT series_id, date FROM ({PRICE_HISTORY_SQL})),
c AS (
  SELECT series_id, CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM h GROUP BY series_id
)
SELECT c.series_id, c.date FROM c ANTI JOIN h ON c.series_id = h.series_id AND c.date = h.date
"""
