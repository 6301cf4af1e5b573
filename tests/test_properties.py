"""Property tests: random small inputs against brute-force Python versions of the same rules."""

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriesmart.operators import earliest_by_day, first_per_key, pct_change_year_ago, sum_by_day
from seriesmart.plans.chain import daily_transactions

EPOCH = datetime(2023, 1, 1, tzinfo=timezone.utc)
EPOCH_1970 = datetime(1970, 1, 1, tzinfo=timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

instants = st.integers(min_value=0, max_value=900 * 86_400).map(lambda s: EPOCH + timedelta(seconds=s))
counts = st.one_of(st.none(), st.integers(min_value=0, max_value=1_000))


@SETTINGS
@given(rows=st.lists(st.tuples(instants, counts), max_size=40), parts=st.integers(min_value=1, max_value=5))
def test_daily_sums_match_brute_force_and_survive_repartitioning(spark, rows, parts):
    frame = spark.createDataFrame(rows, "timestamp timestamp, transaction_count bigint").repartition(parts)
    expected = defaultdict(list)
    for ts, n in rows:
        expected[ts.date()].append(n)
    want = {d: (sum(v for v in vals if v is not None) if any(v is not None for v in vals) else None)
            for d, vals in expected.items()}
    got = dict(sum_by_day(frame, "timestamp", "transaction_count").collect())
    assert got == want
    assert sum(v for v in got.values() if v) == sum(n for _, n in rows if n)


@SETTINGS
@given(rows=st.lists(st.tuples(instants, counts), max_size=40))
def test_trailing_month_totals_add_up_to_the_filtered_rows(spark, rows):
    as_of = datetime(2024, 6, 15, 12, tzinfo=timezone.utc)
    frame = spark.createDataFrame(rows, "timestamp timestamp, transaction_count bigint").withColumn(
        "timestamp_month", F.trunc(F.to_date("timestamp"), "month"))
    bound = date(2023, 6, 1)
    kept = [(ts, n) for ts, n in rows if ts.date().replace(day=1) >= bound]
    out = daily_transactions(frame, as_of).collect()
    assert {r.date_ for r in out} == {ts.date().isoformat() for ts, _ in kept}
    assert sum(r.total_transactions or 0 for r in out) == sum(n or 0 for _, n in kept)


months = st.integers(min_value=0, max_value=47).map(lambda i: date(2020 + i // 12, i % 12 + 1, 1))
values = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10.0, -4.0]))


@SETTINGS
@given(series=st.dictionaries(st.tuples(st.sampled_from(["a", "b"]), months), values, max_size=30))
def test_year_on_year_matches_the_exact_month_rule(spark, series):
    rows = [(k, m, v) for (k, m), v in series.items()]
    frame = spark.createDataFrame(rows, "k string, month date, v double")
    got = {(r.k, r.month): r.yoy for r in pct_change_year_ago(frame, "v", keys=["k"]).collect()}
    want = {}
    for (k, m), v in series.items():
        base = series.get((k, date(m.year - 1, m.month, 1)))
        want[(k, m)] = None if v is None or base is None or base == 0 else 100.0 * (v / base - 1.0)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert (got[key] is None and value is None) or abs(got[key] - value) < 1e-9


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), instants, st.integers(0, 5),
                               st.one_of(st.none(), st.floats(0, 100))), max_size=40, unique_by=lambda r: r[2:3]))
def test_earliest_tick_of_the_day_matches_brute_force(spark, rows):
    frame = spark.createDataFrame(rows, "series_id string, ts timestamp, tick_id bigint, price double")
    got = {(r.series_id, r.day): (r.first_ts.replace(tzinfo=None), r.price, r.ticks)
           for r in earliest_by_day(frame, "ts", "tick_id", "price", keys=["series_id"]).collect()}
    groups = defaultdict(list)
    for s, ts, tick, price in rows:
        groups[(s, ts.date())].append((ts, tick, price))
    want = {}
    for key, ticks in groups.items():
        ts, _, price = min(ticks, key=lambda t: (t[0], t[1]))
        want[key] = (ts.astimezone(timezone.utc).replace(tzinfo=None), price, len(ticks))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["h1", "h2", "h3"]), st.integers(0, 50)), max_size=40,
                     unique_by=lambda r: r), parts=st.integers(1, 4))
def test_first_per_key_is_the_minimum(spark, rows, parts):
    frame = spark.createDataFrame(rows, "k string, loaded bigint").repartition(parts)
    got = {tuple(r) for r in first_per_key(frame, ["k"], ["loaded"]).collect()}
    want = {}
    for k, v in rows:
        want[k] = min(v, want.get(k, v))
    assert got == set(want.items())


pairs = st.lists(st.tuples(st.integers(min_value=0, max_value=4_102_444_800_000),
                           st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))),
                 max_size=20)


@SETTINGS
@given(body_pairs=pairs)
def test_price_pairs_round_trip_exactly(spark, body_pairs):
    import json

    from seriesmart.sources.responses import decode_price_pairs, with_document

    body = json.dumps({"prices": [[ms, price] for ms, price in body_pairs], "total_volumes": []})
    frame = with_document(spark.createDataFrame([(1, body)], "response_id bigint, body string"))
    got = decode_price_pairs(frame).orderBy("pos").collect()
    assert [(r.pos, r.price) for r in got] == [(i, price) for i, (_, price) in enumerate(body_pairs)]
    for row, (ms, _) in zip(got, body_pairs):
        delta = row.ts.replace(tzinfo=timezone.utc) - EPOCH_1970
        assert delta.days * 86_400_000 + delta.seconds * 1000 + delta.microseconds // 1000 == ms
        assert row.day == (EPOCH_1970 + timedelta(milliseconds=ms)).date()

value_texts = st.one_of(st.sampled_from([".", "", "NaN", " 1.5 ", "1e3", "+2", "-.5", "1,000", "abc", "6.4"]),
                        st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str))


@SETTINGS
@given(elements=st.lists(st.tuples(st.dates(min_value=date(2000, 1, 1), max_value=date(2030, 12, 1)), value_texts),
                         max_size=15))
def test_observations_round_trip_with_the_decimal_rule(spark, elements):
    import json
    import re
    from decimal import Decimal

    from seriesmart.sources.responses import decode_observations, with_document

    body = json.dumps({"observations": [{"date": d.isoformat(), "value": v, "realtime_start": "x"} for d, v in elements]})
    frame = with_document(spark.createDataFrame([(1, body)], "response_id bigint, body string"))
    got = [(r.pos, r.date, r.value_text, r.value) for r in decode_observations(frame).orderBy("pos").collect()]
    pattern = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")

    def number(text):
        trimmed = text.strip(" ")
        return float(Decimal(trimmed)) if pattern.match(trimmed) else None

    assert got == [(i, d.isoformat(), v, number(v)) for i, (d, v) in enumerate(elements)]
