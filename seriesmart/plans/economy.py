"""Economic series: stored observation responses and published vintages of index levels.

``econ_observations`` keeps every published vintage of a value (``realtime_start`` to
``realtime_end``). Reports resolve vintages first, then aggregate by month; the year-on-year change
is computed before any start-date filter so the first year keeps its base values.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmart.functions.documents import document_key
from seriesmart.functions.numeric import to_number
from seriesmart.functions.time import DEFAULT_AS_OF, date_text, month_start, today_of
from seriesmart.operators.change import pct_change_year_ago
from seriesmart.operators.dedup import latest_per_key
from seriesmart.plans.feeds import LATEST_USABLE_SQL, VERDICT_SQL
from seriesmart.sinks.schema import ColumnSpec
from seriesmart.sources.responses import decode_observations, latest_response, latest_usable_responses, validate_responses
from seriesmart.sources.tables import read_table

INFLATION_SERIES = "CPI_URBAN_ALL"
INFLATION_START = date(2023, 1, 1)

MONTHLY_INFLATION_COLUMNS = [
    ColumnSpec("date", "string", "First day of the observed month, as YYYY-MM-DD"),
    ColumnSpec("value", "double", "Percent change from the same month a year earlier"),
]

NUMBER_SQL = "CASE WHEN regexp_full_match(trim({0}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim({0}) AS DOUBLE) END"


OBSERVATION_COLUMNS_SQL = (
    "response_id, series_id, fetched_at, i - 1 AS pos, obs[i].date AS date, obs[i].value AS value_text, "
    + NUMBER_SQL.format("obs[i].value") + " AS value"
)


def _observations_sql(responses_sql: str, columns_sql: str = OBSERVATION_COLUMNS_SQL) -> str:
    return f"""
SELECT {columns_sql}
FROM (
  SELECT *, unnest(generate_series(1, len(obs))) AS i FROM (
    SELECT response_id, series_id, fetched_at,
           json_transform(json_extract(body, '$.observations'), '[{{"date":"VARCHAR","value":"VARCHAR"}}]') AS obs
    FROM ({responses_sql}) r
  ) WHERE len(obs) > 0
)
"""


# ---------------------------------------------------------------- stored responses


def monthly_inflation(responses: DataFrame, as_of: datetime = DEFAULT_AS_OF, series_id: str = INFLATION_SERIES) -> DataFrame:
    """Observations of the newest stored response of an economic series, values typed.

    Evaluating the result fails when there is no such response or it is not usable (status other
    than 200, bad JSON, or ``observations`` missing, null or empty), so a load keeps its old table.
    Values are taken as published and are not transformed.
    """
    picked = latest_response(responses, "series_observations", series_id, as_of, required=True)
    elements = F.size(document_key("document", "$.observations", "array<variant>"))
    reason = F.when(F.col("verdict") != "ok", F.col("verdict")).when(
        F.coalesce(elements, F.lit(0)) <= 0, F.lit("no observations"))
    failure = F.raise_error(F.concat(
        F.lit("newest series_observations response for " + series_id + " is unusable: "),
        F.coalesce(F.col("response_id").cast("string"), F.lit("none stored")), F.lit(", "), reason,
    ))
    checked = picked.withColumn(
        "document", F.when(reason.isNotNull(), failure.cast("variant")).otherwise(F.col("document"))
    )
    decoded = decode_observations(checked.select("response_id", "series_id", "document"))
    return decoded.select("date", "value")


def monthly_inflation_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return monthly_inflation(read_table(spark, root, "api_responses"))


MONTHLY_INFLATION_SQL = _observations_sql("""
  SELECT * FROM api_responses
  WHERE source = 'series_observations' AND series_id = 'CPI_URBAN_ALL'
    AND fetched_at <= TIMESTAMPTZ '2025-04-18 12:00:00+00'
  ORDER BY fetched_at DESC, response_id DESC LIMIT 1
""", "obs[i].date AS date, " + NUMBER_SQL.format("obs[i].value") + " AS value")


def observations_decoded(responses: DataFrame) -> DataFrame:
    """Every observation of every usable economic response, with position and typed value."""
    usable = validate_responses(responses.where(F.col("source") == "series_observations"), keep_document=True)
    usable = usable.where(F.col("verdict") == "ok").select("response_id", "series_id", "fetched_at", "document")
    return decode_observations(usable).select(
        "response_id", "series_id", "fetched_at", "pos", "date", "value_text", "value"
    )


def observations_decoded_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return observations_decoded(read_table(spark, root, "api_responses"))


OBSERVATIONS_DECODED_SQL = _observations_sql(
    f"SELECT * FROM ({VERDICT_SQL}) WHERE verdict = 'ok' AND source = 'series_observations'"
)


def monthly_inflation_all_series(responses: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Observation rows of every economic series, each from its newest usable response."""
    latest = latest_usable_responses(responses, as_of, source="series_observations")
    decoded = decode_observations(latest.select("response_id", "series_id", "document"))
    return decoded.select("series_id", "date", "value", "response_id")


def monthly_inflation_all_series_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return monthly_inflation_all_series(read_table(spark, root, "api_responses"))


MONTHLY_INFLATION_ALL_SERIES_SQL = _observations_sql(
    f"SELECT * FROM ({LATEST_USABLE_SQL}) WHERE source = 'series_observations'",
    "series_id, obs[i].date AS date, " + NUMBER_SQL.format("obs[i].value") + " AS value, response_id",
)


# ---------------------------------------------------------------- published vintages


def observation_vintage_latest(observations: DataFrame) -> DataFrame:
    """Per (series_id, obs_date), the newest published vintage with its value typed."""
    latest = latest_per_key(
        observations.select("series_id", "obs_date", "realtime_start", "units", "value"),
        ["series_id", "obs_date"], ["realtime_start"],
    )
    return latest.select(
        "series_id", "obs_date", "realtime_start", "units", F.col("value").alias("value_text"),
        to_number(F.col("value")).alias("value"),
    )


def observation_vintage_latest_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return observation_vintage_latest(read_table(spark, root, "econ_observations"))


OBSERVATION_VINTAGE_LATEST_SQL = f"""
SELECT series_id, obs_date, realtime_start, units, value AS value_text, {NUMBER_SQL.format("value")} AS value FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id, obs_date ORDER BY realtime_start DESC) AS rn
  FROM econ_observations
) WHERE rn = 1
"""


def current_values(observations: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Vintages current at today, repeated rows counted once, values typed.

    ``distinct`` removes copies map-side before its shuffle, so a series or month holding a large
    share of the rows is reduced before any task sees it whole.
    """
    today = today_of(as_of)
    current = observations.where(
        (F.col("realtime_start") <= F.lit(today)) & (F.col("realtime_end") >= F.lit(today))
    ).select("series_id", "obs_date", "realtime_start", "value", month_start("obs_date").alias("month"))
    unique = current.distinct()
    return unique.withColumn("value", to_number(F.col("value")))


def monthly_means_all_series(observations: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per series and month: mean of the current non-NULL values and how many there are."""
    values = current_values(observations, as_of)
    return values.groupBy("series_id", "month").agg(
        F.avg("value").alias("value"), F.count("value").alias("n_values")
    )


def monthly_means_all_series_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return monthly_means_all_series(read_table(spark, root, "econ_observations"))


MONTHLY_MEANS_ALL_SERIES_SQL = f"""
SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       AVG({NUMBER_SQL.format("value")}) AS value, COUNT({NUMBER_SQL.format("value")}) AS n_values
FROM (SELECT DISTINCT series_id, obs_date, realtime_start, value FROM econ_observations
      WHERE realtime_start <= DATE '2025-04-18' AND realtime_end >= DATE '2025-04-18')
GROUP BY 1, 2
"""


def yoy_change_all_series(observations: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Year-on-year percent change of every series' monthly mean, exact calendar months."""
    means = monthly_means_all_series(observations, as_of).select("series_id", "month", "value")
    return pct_change_year_ago(means, "value", keys=["series_id"]).select("series_id", "month", "yoy")


def yoy_change_all_series_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return yoy_change_all_series(read_table(spark, root, "econ_observations"))


YOY_CHANGE_ALL_SERIES_SQL = f"""
WITH m AS ({MONTHLY_MEANS_ALL_SERIES_SQL})
SELECT a.series_id, a.month, CASE WHEN b.value <> 0 THEN 100.0 * (a.value / b.value - 1) END AS yoy
FROM m a LEFT JOIN m b ON b.series_id = a.series_id AND b.month = a.month - INTERVAL 12 MONTH
"""


def series_forecast(observations: DataFrame, as_of: datetime = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Expected monthly level of every series for the months after its last known one.

    Each series goes on from its newest level by its usual monthly step, the median change over a year
    divided by twelve, which neither seasons nor single odd readings move. It starts from the newest
    level, or, where that is odd itself (less than half or more than twice the median of the last
    three), from that median. A series without two levels a year apart stays level.
    """
    known = monthly_means_all_series(observations, as_of).where(F.col("value").isNotNull()).select(
        "series_id", "value", (F.year("month") * 12 + F.month("month")).alias("number"), "month"
    )
    year_ago = Window.partitionBy("series_id").orderBy("number").rangeBetween(-12, -12)
    per_series = known.withColumn("change", F.col("value") - F.first("value").over(year_ago)).groupBy("series_id").agg(
        F.coalesce(F.median("change") / 12, F.lit(0.0)).alias("step"), F.max("month").alias("last"),
        # One entry for each month on the calendar, so the list stays short.
        F.slice(F.sort_array(F.collect_list(F.struct("number", "value")), asc=False), 1, 3).alias("newest"),
    )
    newest = F.col("newest")[0]["value"]
    usual = F.get(F.array_sort(F.col("newest")["value"]), F.floor(F.size("newest") / 2).cast("int"))
    odd = (F.abs(newest) < F.abs(usual) / 2) | (F.abs(newest) > F.abs(usual) * 2)
    return per_series.select(
        "series_id", "last", "step", F.when(odd, usual).otherwise(newest).alias("level"),
        F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead"),
    ).select(
        "series_id", F.add_months("last", F.col("ahead")).alias("month"),
        (F.col("level") + F.col("step") * F.col("ahead")).alias("forecast"),
    )


def series_forecast_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return series_forecast(read_table(spark, root, "econ_observations"))


def monthly_inflation_levels(
    observations: DataFrame, as_of: datetime = DEFAULT_AS_OF, series_id: str = INFLATION_SERIES,
    start: date = INFLATION_START,
) -> DataFrame:
    """One series' year-on-year change from raw levels: ``month`` DATE and ``value``, from ``start``."""
    one = observations.where(F.col("series_id") == F.lit(series_id))
    levels = current_values(one, as_of).groupBy("month").agg(F.avg("value").alias("level"))
    changed = pct_change_year_ago(levels, "level", name="value")
    return changed.where(F.col("month") >= F.lit(start)).select("month", "value")


def monthly_inflation_from_levels(
    observations: DataFrame, as_of: datetime = DEFAULT_AS_OF, series_id: str = INFLATION_SERIES,
    start: date = INFLATION_START,
) -> DataFrame:
    """Monthly inflation computed from published levels, dated as 'YYYY-MM-DD' text."""
    monthly = monthly_inflation_levels(observations, as_of, series_id, start)
    return monthly.select(date_text("month").alias("date"), "value")


def monthly_inflation_from_levels_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return monthly_inflation_from_levels(read_table(spark, root, "econ_observations"))


MONTHLY_INFLATION_FROM_LEVELS_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, AVG({NUMBER_SQL.format("value")}) AS level
  FROM (SELECT DISTINCT series_id, obs_date, realtime_start, value FROM econ_observations
        WHERE series_id = 'CPI_URBAN_ALL' AND realtime_start <= DATE '2025-04-18' AND realtime_end >= DATE '2025-04-18')
  GROUP BY 1
)
SELECT CAST(a.month AS VARCHAR) AS date, CASE WHEN b.level <> 0 THEN 100.0 * (a.level / b.level - 1) END AS value
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 12 MONTH
WHERE a.month >= DATE '2023-01-01'
"""
