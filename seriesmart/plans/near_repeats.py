"""Near repeats: incidents that follow another of the same type close by within two weeks.

Comparing every pair of incidents is out of the question in a busy street. Most incidents are settled
by counting alone: space is cut into cubes so small that all incidents in one are near each other, and
time into periods as long as the limit, so an incident is a near repeat if its cube holds an earlier one
of the same period. Only the first incidents of a cube and period are left to compare with their
surroundings, where each spot is reduced to its first and last incident of a period.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.time import month_start, utc_date
from seriesmart.operators.dedup import distinct_rows
from seriesmart.plans.incidents import INCIDENT_COLUMNS
from seriesmart.sources.tables import read_table

EARTH_RADIUS = 6_371_000.0
DAY_MICROS = 86_400_000_000

AXES = ["_x", "_y", "_z"]


def great_circle_metres(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance between two points on a sphere, given in degrees."""
    north, east = F.radians(other_latitude - latitude) / 2, F.radians(other_longitude - longitude) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _with_position(df: DataFrame) -> DataFrame:
    """Add metres along three axes from the centre of the earth, which know no poles and no date line."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({
        "_x": EARTH_RADIUS * F.cos(latitude) * F.cos(longitude),
        "_y": EARTH_RADIUS * F.cos(latitude) * F.sin(longitude),
        "_z": EARTH_RADIUS * F.sin(latitude),
    })


def _may_hold_neighbours(block: list[str], width: float, metres: float) -> Column:
    """Whether a block comes within reach of a position and the ground runs through it, give or take a metre."""
    gap = nearest = farthest = F.lit(0.0)
    for axis, name in zip(AXES, block, strict=True):
        low, high = F.col(name) * width, (F.col(name) + 1) * width
        gap += F.pow(F.greatest(low - F.col(axis), F.col(axis) - high, F.lit(0.0)), 2)
        nearest += F.least(low * low, high * high)
        farthest += F.greatest(low * low, high * high)
    return (gap <= (metres + 1) ** 2) & (nearest <= (EARTH_RADIUS + 1) ** 2) & (farthest >= (EARTH_RADIUS - 1) ** 2)


def incident_near_repeats(crimes: DataFrame, days: int = 14, metres: float = 400.0) -> DataFrame:
    """Per UTC month and type: located incidents, and how many of them are near repeats.

    A near repeat has another incident of its type before it, at most ``days`` of 24 hours earlier and at
    most ``metres`` away. Exact copies of a row are one incident. Incidents without a time or type repeat none.
    """
    reach = days * DAY_MICROS
    located = distinct_rows(crimes.select(*INCIDENT_COLUMNS)).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    time = F.unix_micros("timestamp")
    every = (
        located.groupBy("primary_type", "timestamp", "latitude", "longitude").agg(F.count("*").alias("incidents"))
        .withColumn("_period", time - F.pmod(time, F.lit(reach)))
    )
    # The joins below need a type and a time. Asked for here, all of them read the same moments.
    complete = F.col("primary_type").isNotNull() & F.col("_period").isNotNull()
    moments = every.where(complete)
    spots = _with_position(
        moments.groupBy("primary_type", "_period", "latitude", "longitude").agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    )
    # A spot stands in its own period with its first incident and in the next one with its last, so that an
    # incident has to be looked up in one period only.
    nothing = F.lit(None).cast("long")
    own = F.struct("_period", "_first", nothing.alias("_before"))
    following = F.struct((F.col("_period") + reach).alias("_period"), nothing.alias("_first"), F.col("_last").alias("_before"))
    known = spots.select("primary_type", "latitude", "longitude", *AXES, F.inline(F.array(own, following)))
    follows = (F.col("_first") < time) | (F.col("_before") >= time - reach)

    side = 0.999 * metres / math.sqrt(3)
    cube = {f"{axis}_cube": F.floor(F.col(axis) / side) for axis in AXES}
    in_cube = ["primary_type", "_period", *cube]
    cubes = known.withColumns(cube).groupBy(*in_cube).agg(F.min("_first").alias("_first"), F.max("_before").alias("_before"))
    openers = (
        _with_position(moments).withColumns(cube).join(cubes, in_cube, "left").where(~F.coalesce(follows, F.lit(False)))
        .select("primary_type", "timestamp", "latitude", "longitude", "incidents", "_period")
    )

    width = 2 * metres
    block = [f"{axis}_block" for axis in AXES]
    around = _with_position(openers)
    for axis, name in zip(AXES, block, strict=True):
        nearby = F.sequence(F.floor((F.col(axis) - metres) / width), F.floor((F.col(axis) + metres) / width))
        around = around.withColumn(name, F.explode(nearby))
    around = around.where(_may_hold_neighbours(block, width, metres)).drop(*AXES)
    others = known.select(
        "primary_type", "_period", *[F.floor(F.col(axis) / width).alias(name) for axis, name in zip(AXES, block, strict=True)],
        F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"), "_first", "_before",
    )
    distance = great_circle_metres(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    # The join holds the right side's rows of a block at once: of openers there are few, however busy the place.
    repeats = (
        others.join(around, ["primary_type", "_period", *block]).where(follows & (distance <= metres))
        .select("primary_type", "timestamp", "latitude", "longitude", "incidents").distinct()
    )

    # Near repeats are all incidents but the openers, and those openers that repeat one in their surroundings.
    none = F.lit(0).cast("long")
    counted = moments.select("timestamp", "primary_type", "incidents", F.col("incidents").alias("near_repeats"))
    counted = counted.unionByName(every.where(~complete).select("timestamp", "primary_type", "incidents", none.alias("near_repeats")))
    for frame, change in [(openers, -F.col("incidents")), (repeats, F.col("incidents"))]:
        counted = counted.unionByName(
            frame.select("timestamp", "primary_type", none.alias("incidents"), change.alias("near_repeats")))
    return (
        counted.groupBy(month_start(utc_date("timestamp")).alias("month"), "primary_type")
        .agg(F.sum("incidents").alias("incidents"), F.sum("near_repeats").alias("near_repeats"))
    )


def incident_near_repeats_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return incident_near_repeats(read_table(spark, root, "crimes"))


INCIDENT_NEAR_REPEATS_SQL = """
WITH c AS (SELECT DISTINCT * FROM crimes WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
r AS (
  SELECT a."timestamp" AS t, a.primary_type, EXISTS (
    SELECT 1 FROM c b
    WHERE b.primary_type = a.primary_type AND b."timestamp" < a."timestamp"
      AND b."timestamp" >= a."timestamp" - INTERVAL 336 HOUR
      AND 2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 400
  ) AS near
  FROM c a
)
SELECT CAST(date_trunc('month', timezone('UTC', t)) AS DATE) AS month, primary_type, COUNT(*) AS incidents,
       COUNT(*) FILTER (near) AS near_repeats
FROM r GROUP BY 1, 2
"""
