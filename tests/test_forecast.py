"""Forecasts of economic series, and tables whose timestamps have no time zone."""

from datetime import date, datetime
from statistics import median

from pyspark.sql import functions as F

from seriesmart.functions.time import add_months
from seriesmart.plans.chain import daily_transactions
from seriesmart.plans.economy import monthly_means_all_series, series_forecast
from seriesmart.sources.tables import read_table

COLUMNS = "series_id string, obs_date date, value string, realtime_start date, realtime_end date, units string"


def published(series: str, values: list[str], start: date = date(2023, 1, 1)) -> list[tuple]:
    return [(series, add_months(start, i), v, date(2023, 1, 1), date(9999, 12, 31), "index") for i, v in enumerate(values)]


def test_series_go_on_by_their_usual_step(spark):
    rising = [str(100 + 2 * i) for i in range(20)]
    rising[7] = rising[18] = "0"  # single odd readings
    rows = published("rising", rising) + published("short", ["5", ".", "7"]) + published("empty", [".", "NaN"])
    rows += published("odd end", ["50"] * 15 + ["0"])
    late = [("rising", date(2024, 9, 1), "999", date(2025, 5, 1), date(9999, 12, 31), "index")]
    got = series_forecast(spark.createDataFrame(rows + rows[:5] + late, COLUMNS)).collect()
    forecast = {(r.series_id, r.month): r.forecast for r in got}
    assert len(got) == 36
    for ahead in range(1, 13):
        assert abs(forecast["rising", add_months(date(2024, 8, 1), ahead)] - (138 + 2 * ahead)) < 1e-9
        assert forecast["short", add_months(date(2023, 3, 1), ahead)] == 7
        assert forecast["odd end", add_months(date(2024, 4, 1), ahead)] == 50


def test_forecasts_beat_the_last_known_level(spark, sf001):
    """Made a year before the tables end, against the levels published since."""
    observations, then = read_table(spark, sf001, "econ_observations"), datetime(2024, 6, 18)
    later = {(r.series_id, r.month): r.value
             for r in monthly_means_all_series(observations, datetime(9999, 12, 31)).where("value != 0").collect()}
    last = {r.series_id: r.value for r in monthly_means_all_series(observations, then).where("value is not null")
            .groupBy("series_id").agg(F.max_by("value", "month").alias("value")).collect()}
    pairs = [(r, later[r.series_id, r.month]) for r in series_forecast(observations, then).collect()
             if (r.series_id, r.month) in later]
    assert pairs
    ours = median(abs(r.forecast - true) / abs(true) for r, true in pairs)
    assert ours < 0.9 * median(abs(last[r.series_id] - true) / abs(true) for r, true in pairs)


def test_timestamps_without_a_zone_are_utc(spark, sf001, scratch):
    blocks = read_table(spark, sf001, "blocks")
    zoneless = [F.col(n).cast("timestamp_ntz").alias(n) if t == "timestamp" else F.col(n) for n, t in blocks.dtypes]
    blocks.select(*zoneless).write.parquet(f"{scratch}/blocks.parquet")
    again = read_table(spark, scratch, "blocks")
    assert again.dtypes == blocks.dtypes
    assert sorted(daily_transactions(again).collect()) == sorted(daily_transactions(blocks).collect())
