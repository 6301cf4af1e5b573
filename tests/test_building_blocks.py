"""Smaller building blocks: SQL scans, response splits, series filters, counts and join guards."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from seriesmart.operators import count_by_day, filter_series_since, join_on_date, join_series_chain, row_count
from seriesmart.operators.joins import ChainStep
from seriesmart.sources import read_table, scan_sql, split_validated
from tests.helpers import assert_same_rows, duck_for, utc


def test_scan_sql_binds_named_parameters(spark, sf001):
    crimes = read_table(spark, sf001, "crimes")
    frame = scan_sql(
        spark,
        "SELECT date_trunc('MONTH', clearance_date) AS month, COUNT(unique_key) AS total_crimes FROM crimes "
        "WHERE clearance_date >= :start GROUP BY 1",
        {"crimes": crimes}, {"start": utc(2024, 1, 1)},
    )
    expected = duck_for(sf001).execute(
        "SELECT date_trunc('month', timezone('UTC', clearance_date)) AS month, COUNT(unique_key) FROM crimes "
        "WHERE clearance_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY 1").fetchall()
    assert_same_rows(frame.collect(), expected)


def test_split_validated_partitions_every_response(spark, sf001):
    responses = read_table(spark, sf001, "api_responses")
    accepted, rejects = split_validated(responses)
    assert accepted.columns == responses.columns
    assert set(rejects.columns) == set(responses.columns) | {"verdict"}
    ids_ok = {r[0] for r in accepted.select("response_id").collect()}
    ids_bad = {r[0] for r in rejects.select("response_id").collect()}
    assert not ids_ok & ids_bad and len(ids_ok | ids_bad) == responses.count()


def test_series_filter_matches_exactly_and_from_a_start(spark):
    frame = spark.createDataFrame([("bitcoin/usd", date(2024, 1, 1)), ("bitcoin/eur", date(2024, 2, 1)),
                                   ("bitcoin/usd", date(2023, 12, 31))], "series_id string, d date")
    kept = filter_series_since(frame, "series_id", "bitcoin/usd", "d", date(2024, 1, 1))
    assert [tuple(r) for r in kept.collect()] == [("bitcoin/usd", date(2024, 1, 1))]


def test_counts_ignore_nulls_and_empty_days_have_no_row(spark):
    frame = spark.createDataFrame([(utc(2024, 1, 1, 3), 1), (utc(2024, 1, 1, 4), None), (utc(2024, 1, 3), 2)],
                                  "ts timestamp, idx bigint")
    assert dict(count_by_day(frame, "ts", "idx").collect()) == {date(2024, 1, 1): 1, date(2024, 1, 3): 1}
    assert row_count(frame).first().rows == 3


def test_joins_keep_both_keys_and_reject_name_clashes(spark):
    left = spark.createDataFrame([(date(2024, 1, 1), 1), (date(2024, 1, 2), 2), (None, 3)], "d date, a int")
    right = spark.createDataFrame([(date(2024, 1, 2), 9), (None, 8)], "rd date, b int")
    out = join_series_chain(left, [ChainStep(right, "d", "rd", "left")])
    assert sorted((r.a, r.rd, r.b) for r in out.collect()) == [(1, None, None), (2, date(2024, 1, 2), 9), (3, None, None)]
    with pytest.raises(ValueError):
        join_on_date(left, right.withColumnRenamed("b", "A"), "d", "rd")
    inner = join_on_date(left, right, "d", "rd", "inner")
    assert inner.columns == ["d", "a", "rd", "b"] and inner.count() == 1
    assert inner.where(F.col("rd").isNull()).count() == 0


def test_responses_round_trip_through_json_lines(spark, sf001, scratch):
    from seriesmart.sources import read_responses

    stored = read_table(spark, sf001, "api_responses")
    folder = f"{scratch}/responses-json"
    stored.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
    landed = read_responses(spark, folder, "json")
    assert landed.columns == stored.columns
    assert_same_rows(landed.collect(), stored.collect())
    assert read_responses(spark, f"{sf001}/api_responses.parquet").count() == stored.count()


def test_scan_sql_leaves_the_sessions_views_alone(spark):
    spark.range(3).toDF("n").createOrReplaceTempView("numbers")
    before = sorted(t.name for t in spark.catalog.listTables())
    own = spark.range(5).toDF("n")
    text = "WITH doubled AS (SELECT n * 2 AS n FROM numbers) SELECT n, '{x}' AS brace FROM doubled WHERE n > :least -- all"
    answer = scan_sql(spark, text, {"numbers": own}, {"least": 3})
    assert sorted(tuple(r) for r in answer.collect()) == [(4, "{x}"), (6, "{x}"), (8, "{x}")]
    assert sorted(t.name for t in spark.catalog.listTables()) == before
    assert spark.table("numbers").count() == 3
    spark.catalog.dropTempView("numbers")
