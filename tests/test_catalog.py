"""Refreshes between catalog tables."""

import uuid

import pytest

from seriesmart.plans.catalog import catalog_refresh_from_tables
from seriesmart.sinks.catalog import replace_catalog_table


@pytest.fixture()
def database(spark, scratch):
    name = f"db_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    return name


def names_in(spark, database):
    return [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]


def test_a_replaced_managed_table_is_kept_under_another_name(spark, database):
    spark.sql(f"CREATE TABLE {database}.numbers USING parquet AS SELECT 7 AS n")
    replace_catalog_table(spark.range(2).toDF("n"), database, "numbers")
    assert spark.table(f"{database}.numbers").count() == 2
    kept = [name for name in names_in(spark, database) if name != "numbers"]
    assert len(kept) == 1 and spark.table(f"{database}.{kept[0]}").first().n == 7
