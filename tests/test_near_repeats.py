"""Near repeats against a comparison of all pairs, on incidents made up for the test."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from seriesmart.plans.incidents import INCIDENT_COLUMNS
from seriesmart.plans.near_repeats import incident_near_repeats

SCHEMA = ("unique_key BIGINT, address STRING, primary_type STRING, description STRING, district STRING, zipcode STRING, "
          "clearance_status STRING, clearance_date TIMESTAMP, timestamp TIMESTAMP, latitude DOUBLE, longitude DOUBLE")
START = datetime(2024, 1, 20, tzinfo=timezone.utc)


def _row(key, kind, time, latitude, longitude):
    values = {"unique_key": key, "primary_type": kind, "timestamp": time, "latitude": latitude, "longitude": longitude}
    return tuple(values.get(column) for column in INCIDENT_COLUMNS)


def _metres(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in row[-2:]] for row in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def _all_pairs(rows):
    counts, repeats = Counter(), Counter()
    located = {row for row in rows if None not in row[-2:]}
    for row in located:
        kind, time = row[2], row[8]
        group = (time and time.date().replace(day=1), kind)
        counts[group] += 1
        repeats[group] += any(
            kind is not None and kind == other[2] and time and other[8]
            and timedelta(0) < time - other[8] <= timedelta(days=14) and _metres(row, other) <= 400
            for other in located
        )
    return {group: (count, repeats[group]) for group, count in counts.items()}


@pytest.mark.parametrize("latitude, longitude", [(30.27, -97.74), (0.0, 180.0), (89.999, 10.0), (-33.9, 0.0)])
def test_near_repeats_equal_all_pairs(spark, latitude, longitude):
    rng = random.Random(3)
    degree = 111_195
    rows = []
    for key in range(700):
        east = rng.gauss(0, 1500) / (degree * math.cos(math.radians(latitude)))
        east = (longitude + east + 180) % 360 - 180
        time = START + timedelta(hours=rng.randrange(0, 24 * 120, 6))
        rows.append(_row(key, rng.choice("AAB"), time, min(90.0, latitude + rng.gauss(0, 1500) / degree), east))
    spot = (latitude, longitude)
    rows += [_row(1000, "C", START, *spot), _row(1001, "C", START, *spot), _row(1002, "C", START + timedelta(days=14), *spot)]
    rows += [_row(1003, "C", START + timedelta(days=28, microseconds=1), *spot)]
    rows += [_row(1004, "A", START, None, longitude), _row(1005, None, START, *spot), _row(1006, None, START + timedelta(1), *spot)]
    rows += [_row(1007, "A", None, *spot), _row(1008, "D", datetime(1969, 12, 30, tzinfo=timezone.utc), *spot)]
    rows += [_row(1009, "D", datetime(1970, 1, 2, tzinfo=timezone.utc), *spot), *rows[:40]]
    found = incident_near_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.month, r.primary_type): (r.incidents, r.near_repeats) for r in found} == _all_pairs(rows)


def test_no_incidents(spark):
    assert incident_near_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_incidents_are_looked_up_with_three_joins(spark):
    """Two with what their cube holds, one with their surroundings in a single period."""
    frame = incident_near_repeats(spark.createDataFrame([], SCHEMA))
    plan = frame._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join Inner") == 1 and plan.count("Join LeftOuter") == 2 and "Join LeftAnti" not in plan


def test_incidents_at_opposite_block_borders(spark):
    """Pairs 399 and 401 metres apart, moved step by step across the borders that space is cut at."""
    rows, degree = [], 6_371_000 * math.pi / 180
    for step in range(60):
        latitude, kind = 45 + step * 37 / degree, f"type {step}"
        rows.append(_row(3 * step, kind, START, latitude, 45.0))
        rows.append(_row(3 * step + 1, kind, START + timedelta(days=9), latitude + 399 / degree, 45.0))
        rows.append(_row(3 * step + 2, kind, START + timedelta(days=9), latitude - 401 / degree, 45.0))
    found = incident_near_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.month, r.primary_type): (r.incidents, r.near_repeats) for r in found} == _all_pairs(rows)
