"""Reference data read from files: country attributes from a header CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmart.sinks.tables import replace_table
from seriesmart.sources.tables import read_csv


def countries_load(spark: SparkSession, csv_path: str) -> DataFrame:
    """Country attributes read with their header and inferred types, one row per data line.

    Names keep their commas, quotes, accents and edge spaces; an empty field reads as NULL.
    """
    return read_csv(spark, csv_path)


def load_countries(spark: SparkSession, csv_path: str, target: str) -> int:
    """Replace the country table with the file's rows and inferred schema; returns the row count."""
    return replace_table(countries_load(spark, csv_path), target)
