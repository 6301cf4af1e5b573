"""Public-records series: reported incidents counted by month of clearance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.time import DEFAULT_AS_OF, as_of_utc
from seriesmart.operators.change import pct_change_year_ago
from seriesmart.operators.dedup import distinct_rows
from seriesmart.operators.rollups import count_by_month
from seriesmart.sinks.schema import ColumnSpec
from seriesmart.sources.tables import read_table, scan_sql

MONTHLY_INCIDENTS_COLUMNS = [
    ColumnSpec("month", "date", "First day of the month in which incidents were cleared"),
    ColumnSpec("total_crimes", "bigint", "Incidents with a report number cleared that month"),
]

INCIDENT_COLUMNS = [
    "unique_key", "address", "primary_type", "description", "district", "zipcode", "clearance_status",
    "clearance_date", "timestamp", "latitude", "longitude",
]


def monthly_incidents(crimes: DataFrame) -> DataFrame:
    """Per UTC month of clearance, over all history: incidents with a non-NULL report number.

    Uncleared incidents form one NULL month; rows are sorted by month, NULL first.
    """
    monthly = count_by_month(crimes.select("clearance_date", "unique_key"), "clearance_date", "unique_key",
                             name="total_crimes")
    return monthly.orderBy(F.col("month").asc_nulls_first())


def monthly_incidents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return monthly_incidents(read_table(spark, root, "crimes"))


MONTHLY_INCIDENTS_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', clearance_date)) AS DATE) AS month, COUNT(unique_key) AS total_crimes
FROM crimes
GROUP BY 1
ORDER BY 1 NULLS FIRST
"""


def incidents_yoy_change(crimes: DataFrame) -> DataFrame:
    """Monthly cleared-incident counts with their change from the same month a year earlier."""
    monthly = count_by_month(crimes.select("clearance_date", "unique_key"), "clearance_date", "unique_key",
                             name="total_crimes").where(F.col("month").isNotNull())
    return pct_change_year_ago(monthly, "total_crimes")


def incidents_yoy_change_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return incidents_yoy_change(read_table(spark, root, "crimes"))


INCIDENTS_YOY_CHANGE_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', timezone('UTC', clearance_date)) AS DATE) AS month, COUNT(unique_key) AS total_crimes
  FROM crimes WHERE clearance_date IS NOT NULL GROUP BY 1
)
SELECT a.month, a.total_crimes,
       CASE WHEN b.total_crimes <> 0 THEN 100.0 * (CAST(a.total_crimes AS DOUBLE) / b.total_crimes - 1) END AS yoy
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 12 MONTH
"""


def incidents_dedup(crimes: DataFrame) -> DataFrame:
    """Distinct incident rows: exact copies collapse, any difference keeps rows apart."""
    return distinct_rows(crimes.select(*INCIDENT_COLUMNS))


def incidents_dedup_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return incidents_dedup(read_table(spark, root, "crimes"))


INCIDENTS_DEDUP_SQL = f"SELECT DISTINCT {', '.join(chr(34) + c + chr(34) for c in INCIDENT_COLUMNS)} FROM crimes"


def head_incidents(crimes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` incidents with the smallest report numbers; NULL numbers sort last.

    A top-k: each partition keeps its own best ``n`` and only those are merged. The remaining
    columns break ties so the preview is deterministic.
    """
    ordering = [F.col(c).asc_nulls_last() for c in INCIDENT_COLUMNS]
    return crimes.select(*INCIDENT_COLUMNS).orderBy(*ordering).limit(n)


def head_incidents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return head_incidents(read_table(spark, root, "crimes"))


HEAD_INCIDENTS_SQL = (
    f"SELECT {', '.join(chr(34) + c + chr(34) for c in INCIDENT_COLUMNS)} FROM crimes ORDER BY "
    + ", ".join(f'"{c}" NULLS LAST' for c in INCIDENT_COLUMNS) + " LIMIT 5"
)


DISTRICT_TREND_QUERY = """
SELECT district, primary_type, last_year, year_before,
       CASE WHEN year_before > 0 THEN 100 * (CAST(last_year AS DOUBLE) / year_before - 1) END AS change
FROM (
  SELECT district, primary_type, count_if(days_ago < 365) AS last_year, count_if(days_ago >= 365) AS year_before
  FROM (SELECT *, (unix_micros(:as_of) - unix_micros(timestamp)) / 86400000000D AS days_ago FROM (SELECT DISTINCT * FROM crimes))
  WHERE days_ago >= 0 AND days_ago < 730
  GROUP BY district, primary_type
)
"""
"""Incidents of the last 365 days and of the 365 before, by district and type, in Spark's SQL."""


def sql_district_trend(crimes: DataFrame, as_of: datetime = DEFAULT_AS_OF, query: str = DISTRICT_TREND_QUERY) -> DataFrame:
    """How incidents changed from one year to the next, or the answer to another question asked in SQL.

    The text may name the table ``crimes`` and the parameter ``:as_of``.
    """
    return scan_sql(crimes.sparkSession, query, {"crimes": crimes}, {"as_of": as_of_utc(as_of)})


def sql_district_trend_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sql_district_trend(read_table(spark, root, "crimes"))


SQL_DISTRICT_TREND_SQL = """
WITH c AS (
  SELECT district, primary_type,
         COUNT(*) FILTER ("timestamp" > TIMESTAMPTZ '2024-04-18 12:00:00+00') AS last_year,
         COUNT(*) FILTER ("timestamp" <= TIMESTAMPTZ '2024-04-18 12:00:00+00') AS year_before
  FROM (SELECT DISTINCT * FROM crimes)
  WHERE "timestamp" > TIMESTAMPTZ '2023-04-19 12:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-18 12:00:00+00'
  GROUP BY 1, 2
)
SELECT *, CASE WHEN year_before > 0 THEN 100 * (last_year / year_before - 1) END AS change FROM c
"""
