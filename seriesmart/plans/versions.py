"""The daily transaction report published month by month, each version as the report stood then."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.time import add_months, day_start, first_of_month, utc_date
from seriesmart.plans.chain import daily_transactions
from seriesmart.sinks.tables import scratch_path
from seriesmart.sinks.versions import publish_version, read_versions
from seriesmart.sources.tables import read_table


def month_starts_between(blocks: DataFrame) -> list[date]:
    """The month starts later than the first delivery and not later than the last."""
    first, last = blocks.agg(utc_date(F.min("loaded_at")), utc_date(F.max("loaded_at"))).first()
    months = []
    while first is not None and (month := add_months(first_of_month(first), len(months) + 1)) <= last:
        months.append(month)
    return months


def publish_daily_transactions(blocks: DataFrame, database: str, name: str, folder: str) -> None:
    """Publish a version for every month start since the first delivery, from the blocks delivered before it."""
    for month in month_starts_between(blocks):
        delivered = blocks.where(F.col("loaded_at") < day_start(month))
        as_of = datetime(month.year, month.month, month.day, tzinfo=timezone.utc)
        publish_version(daily_transactions(delivered, as_of), database, name, month, folder)


def report_versions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish all versions in a new database and return them side by side."""
    name, database = "daily_transactions", f"reports_{uuid.uuid4().hex[:12]}"
    folder = scratch_path(spark, database)
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    blocks = read_table(spark, root, "blocks")
    publish_daily_transactions(blocks, database, name, f"{folder}/{name}")
    if not spark.catalog.tableExists(f"{database}.{name}"):  # there is no month start among the deliveries
        return spark.createDataFrame([], "version DATE, date_ STRING, total_transactions BIGINT")
    return read_versions(spark, database, name).select("version", "date_", "total_transactions")


REPORT_VERSIONS_SQL = """
WITH versions AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', first) + INTERVAL 1 MONTH, last, INTERVAL 1 MONTH)) AS DATE) AS version
  FROM (SELECT timezone('UTC', MIN(loaded_at)) AS first, timezone('UTC', MAX(loaded_at)) AS last FROM blocks)
)
SELECT version, CAST(CAST(timezone('UTC', "timestamp") AS DATE) AS VARCHAR) AS date_,
       CAST(SUM(transaction_count) AS BIGINT) AS total_transactions
FROM versions JOIN blocks ON timezone('UTC', loaded_at) < version AND timestamp_month >= version - INTERVAL 12 MONTH
GROUP BY 1, 2
"""
