"""Table, SQL and CSV scans.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Scans stay lazy: callers add filters
and projections and Catalyst pushes them into the reader (``PushedFilters``, narrow ``ReadSchema``).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType


def table_path(root: str, name: str) -> str:
    """Location of a named table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Lazy scan of a named Parquet table.

    Timestamps stored without a time zone are read as UTC instants, unless a schema says otherwise.
    """
    path = table_path(root, name)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    table = spark.read.parquet(path)
    if not any(isinstance(field.dataType, TimestampNTZType) for field in table.schema):
        return table
    instants = [
        StructField(f.name, TimestampType() if isinstance(f.dataType, TimestampNTZType) else f.dataType, True, f.metadata)
        for f in table.schema
    ]
    return spark.read.schema(StructType(instants)).parquet(path)


def scan_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Answer a SELECT in Spark's dialect in which the given names stand for the given DataFrames.

    The names hold for this text alone: the session's own tables and views of the same names are
    neither read nor replaced, and none is left behind. Parameters are bound with named markers
    (``:as_of``), never by string formatting.
    """
    text = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    if not tables:
        return spark.sql(text.format(), args=args or {})
    frames = {f"table_{number}": frame for number, frame in enumerate(tables.values())}
    named = ", ".join(f"`{name}` AS (SELECT * FROM {{{key}}})" for name, key in zip(tables, frames, strict=True))
    return spark.sql(f"WITH {named} SELECT * FROM (\n{text}\n)", args=args or {}, **frames)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read header CSV files with RFC 4180 quoting (inner quotes doubled).

    Without a schema the column types are inferred, which costs one extra pass over the files; pass
    a schema for large inputs. Empty fields read as NULL and spaces inside fields are kept.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_ticker_bars(bars: DataFrame, ticker: str, today: date, days: int = 365) -> DataFrame:
    """One ticker's daily bars with ``today - days <= bar_date < today``; today is excluded."""
    start = today - timedelta(days=days)
    return bars.where(
        (F.col("ticker") == F.lit(ticker))
        & (F.col("bar_date") >= F.lit(start))
        & (F.col("bar_date") < F.lit(today))
    )
