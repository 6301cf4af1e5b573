"""Year-on-year change of economic series as it was known at each time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.numeric import to_number
from seriesmart.functions.time import month_start
from seriesmart.operators.change import percent_change
from seriesmart.plans.economy import NUMBER_SQL
from seriesmart.sources.tables import read_table


def _current_mean(rows: Column, day: Column) -> tuple[Column, Column]:
    """How many of the rows are current on a day, and the mean of their values (NULL without any)."""
    current = F.filter(rows, lambda row: (row["start"] <= day) & (row["stop"] > day))
    values = F.filter(F.transform(current, lambda row: row["value"]), lambda value: value.isNotNull())
    total = F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far + value)
    return F.size(current), F.when(F.size(values) > 0, total / F.size(values))


def yoy_as_published(observations: DataFrame) -> DataFrame:
    """Per series and month, every period in which one year-on-year change was the published one.

    A published row is current from ``realtime_start`` to ``realtime_end``, both days included. Wherever
    a row of the month or of the month a year earlier begins or ends, a new period starts, also when the
    change stays the same; days on which the month itself has no current row belong to none.

    Each row goes to its own month and to the month a year later, so one aggregation brings together what
    a change depends on: the published rows of two months of one series, which the calendar and the number
    of revisions bound however many series there are.
    """
    rows = observations.select("series_id", "obs_date", "realtime_start", "realtime_end", "value").distinct().select(
        "series_id", month_start("obs_date").alias("month"), F.struct(
            F.unix_date("realtime_start").alias("start"), (F.unix_date("realtime_end") + 1).alias("stop"),
            to_number("value").alias("value"),
        ).alias("row")).where("row.start < row.stop")
    uses = F.explode(F.array(
        F.struct("month", F.lit(True).alias("own")), F.struct(F.add_months("month", 12).alias("month"), F.lit(False).alias("own"))))
    both = rows.select("series_id", "row", uses.alias("use")).groupBy("series_id", F.col("use.month").alias("month")).agg(
        F.collect_list(F.when(F.col("use.own"), F.col("row"))).alias("own"),
        F.collect_list(F.when(~F.col("use.own"), F.col("row"))).alias("base"),
    ).where(F.size("own") > 0)

    borders = F.array_sort(F.array_distinct(F.flatten(F.array("own.start", "own.stop", "base.start", "base.stop"))))
    periods = both.withColumn("borders", borders).withColumn("at", F.explode(F.sequence(F.lit(1), F.size("borders") - 1)))
    first = F.element_at("borders", F.col("at"))
    current, value = _current_mean(F.col("own"), first)
    _, base = _current_mean(F.col("base"), first)
    return periods.where(current > 0).select(
        "series_id", "month", F.date_from_unix_date(first).alias("known_from"),
        F.date_from_unix_date(F.element_at("borders", F.col("at") + 1) - 1).alias("known_to"),
        percent_change(value, base).alias("yoy"),
    )


def yoy_as_published_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return yoy_as_published(read_table(spark, root, "econ_observations"))


YOY_AS_PUBLISHED_SQL = f"""
WITH r AS (
  SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS month, realtime_start AS s, realtime_end AS e,
         {NUMBER_SQL.format("value")} AS value
  FROM (SELECT DISTINCT series_id, obs_date, realtime_start, realtime_end, value FROM econ_observations)
  WHERE realtime_start <= realtime_end
), used AS (
  SELECT series_id, month, month AS of_month, s, e, value FROM r
  UNION ALL SELECT series_id, CAST(month + INTERVAL 12 MONTH AS DATE), month, s, e, value FROM r
), borders AS (
  SELECT series_id, month, s AS known_from FROM used UNION SELECT series_id, month, e + 1 FROM used
), periods AS (
  SELECT *, LEAD(known_from) OVER (PARTITION BY series_id, month ORDER BY known_from) - 1 AS known_to FROM borders
), means AS (
  SELECT p.series_id, p.month, p.known_from, p.known_to,
         COUNT(*) FILTER (u.of_month = p.month) AS own,
         AVG(u.value) FILTER (u.of_month = p.month) AS value, AVG(u.value) FILTER (u.of_month < p.month) AS base
  FROM periods p JOIN used u ON u.series_id = p.series_id AND u.month = p.month
                            AND u.s <= p.known_from AND u.e >= p.known_from
  GROUP BY ALL
)
SELECT series_id, month, known_from, known_to, CASE WHEN base <> 0 THEN 100.0 * (value / base - 1) END AS yoy
FROM means WHERE own > 0
"""
