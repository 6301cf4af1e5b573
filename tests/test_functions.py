"""Column helpers: UTC dates, the clock, numeric coercion and JSON documents."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import utc
from seriesmart.functions import (
    as_of_utc,
    date_text,
    document_key,
    has_value,
    parse_document,
    timestamp_literal,
    to_number,
    trailing_month_bound,
    utc_date,
)

NUMBERS = [
    (" 1.5 ", 1.5), ("1e3", 1000.0), ("+2", 2.0), ("-.5", -0.5), ("6.4", 6.4), (" 276.598 ", 276.598),
    (".", None), ("", None), ("NaN", None), ("1,000", None), ("1d", None), ("1f", None), ("0x1p3", None),
    ("inf", None), ("abc", None), (None, None),
]


def test_to_number_reads_only_decimal_text(spark):
    frame = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r[0] for r in frame.select(to_number("t")).collect()]
    assert got == [v for _, v in NUMBERS]


def test_utc_date_ignores_the_session_time_zone(spark):
    frame = spark.createDataFrame([(utc(2024, 1, 1, 23, 30),), (utc(2024, 1, 2, 0, 0),), (utc(1969, 12, 31, 23, 59),)],
                                  "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = [r[0] for r in frame.select(utc_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [date(2024, 1, 1), date(2024, 1, 2), date(1969, 12, 31)]


def test_clock_and_bounds():
    assert as_of_utc("2025-04-18T12:00:00") == utc(2025, 4, 18, 12)
    assert trailing_month_bound(utc(2025, 4, 18, 12), 12) == date(2024, 4, 1)
    assert trailing_month_bound(utc(2025, 1, 5), 1) == date(2024, 12, 1)


def test_timestamp_literal_is_exact(spark):
    got = spark.range(1).select(timestamp_literal(utc(2025, 4, 18, 12, 0, 0, 123456)).alias("t")).first().t
    assert got.replace(tzinfo=None) == utc(2025, 4, 18, 12, 0, 0, 123456).replace(tzinfo=None)


def test_date_text(spark):
    assert spark.range(1).select(date_text(F.lit(date(2024, 3, 9)))).first()[0] == "2024-03-09"


# Bodies made up for the test, including malformed ones.
BODIES = [
    ('{"prices":[[1,2]]}', True), ("{}", True), ("oops", False), ("", False), (None, False),
    ('{"prices":[[1,2],[3', False), ('{"a":1} xyz', False), ('{"a":1}{"b":2}', False), ("{'a':1}", False),
    ('{"a":1,}', False), ('{"p":[NaN]}', False), ("<html>500</html>", False), ("  [1, 2]  ", True), ("null", True),
]


@pytest.mark.parametrize("body,valid", BODIES)
def test_parse_document_is_strict(spark, body, valid):
    frame = spark.createDataFrame([(body,)], "body string")
    assert frame.select(parse_document("body").isNotNull()).first()[0] is valid


def test_nested_lookups(spark):
    frame = spark.createDataFrame(
        [('{"data":{"market_cap_percentage":{"btc":60}}}',), ('{"data":null}',), ("{}",)], "body string"
    ).select(parse_document("body").alias("d"))
    got = frame.select(
        document_key("d", "$.data.market_cap_percentage.btc", "double"),
        document_key("d", "$.data.market_cap_percentage.usdt", "double"),
        has_value("d", "$.data"),
    ).collect()
    assert [tuple(r) for r in got] == [(60.0, None, True), (None, None, False), (None, None, False)]
