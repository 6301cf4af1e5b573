"""Reports published as whole versions."""

import uuid
from datetime import date
from threading import Event, Thread

import pytest

from seriesmart.sinks.versions import publish_version, read_versions


@pytest.fixture()
def database(spark, scratch):
    name = f"db_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    return name


def numbers(spark, first, count):
    return spark.range(first, first + count).toDF("n")


def test_a_reader_always_gets_one_whole_version(spark, database, scratch):
    publish_version(numbers(spark, 0, 20), database, "report", date(2024, 1, 1), scratch)
    done, seen = Event(), []

    def read():
        while not done.is_set():
            seen.append(sorted(r.n for r in spark.table(f"{database}.report").collect()))

    reader = Thread(target=read)
    reader.start()
    for number in range(1, 50):
        publish_version(numbers(spark, 100 * number, 20), database, "report", date(2024, 1, 1 + number % 28), scratch)
    done.set()
    reader.join()
    whole = [list(range(100 * number, 100 * number + 20)) for number in range(50)]
    assert len(seen) > 10 and all(rows in whole for rows in seen)


def test_earlier_versions_stay_and_a_failure_changes_nothing(spark, database, scratch):
    for month in (1, 2):
        publish_version(numbers(spark, month, 1), database, "report", date(2024, month, 1), scratch)
    publish_version(numbers(spark, 5, 1), database, "report", date(2024, 2, 1), scratch)  # published again
    with pytest.raises(Exception, match="broken"):
        publish_version(spark.sql("SELECT raise_error('broken') AS n"), database, "report", date(2024, 3, 1), scratch)
    assert [r.n for r in spark.table(f"{database}.report").collect()] == [5]
    stored = {(r.version, r.n) for r in read_versions(spark, database, "report").collect()}
    assert stored == {(date(2024, 1, 1), 1), (date(2024, 2, 1), 5)}
