"""Refresh jobs between named catalog tables."""

from __future__ import annotations

import logging
import re
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.time import DEFAULT_AS_OF, as_of_utc
from seriesmart.plans.refresh import JOBS, REFRESH_ORDER
from seriesmart.sinks.catalog import register_tables, replace_catalog_table
from seriesmart.sinks.tables import scratch_path

LOG = logging.getLogger(__name__)

PERIODS = {"monthly_incidents": "month", "daily_transactions": "date_", "daily_price": "timestamp", "monthly_inflation": "date"}
"""The column of each job's table that says which day or month a row is about."""

STATE_SCHEMA = "job STRING, status STRING, reason STRING, row_count BIGINT, first_period STRING, last_period STRING"


def failure_reason(error: Exception) -> str:
    """What went wrong, without the task and stage numbers that differ between runs."""
    conditions = re.findall(r"\[[A-Z][A-Z0-9_.]+\] [^\n]*", str(error))
    return conditions[-1] if conditions else (str(error).splitlines() or [type(error).__name__])[0]


def table_state(spark: SparkSession, database: str, name: str, period: str) -> tuple[int, str | None, str | None]:
    """Rows of a catalog table and its first and last period; no rows when there is no such table."""
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        return 0, None, None
    day = F.col(period).cast("string")
    return tuple(spark.table(f"`{database}`.`{name}`").agg(F.count("*"), F.min(day), F.max(day)).first())


def catalog_refresh(
    spark: SparkSession, sources: str, targets: str, as_of: datetime | str | None = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the incident, transaction, price and inflation tables of one database from those of another.

    Stops at the first failure, whose table keeps its rows. Returns a row for each job that ran: what
    its table holds afterwards, or why the job failed.
    """
    clock, states = as_of_utc(as_of), []

    def read(name: str) -> DataFrame:
        if not spark.catalog.tableExists(f"`{sources}`.`{name}`"):
            raise LookupError(f"there is no source table {name}")
        return spark.table(f"`{sources}`.`{name}`")

    for name in REFRESH_ORDER:
        job = JOBS[name]
        try:
            replace_catalog_table(job.build(read, clock), targets, name, job.columns, job.partition_by, job.allow_empty)
            states.append((name, "ok", None, *table_state(spark, targets, name, PERIODS[name])))
        except Exception as error:
            LOG.exception("job %s failed", name)
            states.append((name, "failed", failure_reason(error), None, None, None))
            break
    return spark.createDataFrame(states, STATE_SCHEMA)


def catalog_refresh_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Name the source tables of a folder in a new database and refresh into it."""
    database = f"reports_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, database)}'")
    register_tables(spark, root, database, ["crimes", "blocks", "api_responses"])
    return catalog_refresh(spark, database, database)
