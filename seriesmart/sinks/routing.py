"""Writing usable and unusable rows apart in one pass.

Both go into one folder, partitioned by ``usable``, so the rows are computed once and a reader of either
side opens only its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_routed(rows: DataFrame, path: str, usable: Column) -> StructType:
    """Write the rows to a new folder, split by ``usable``; returns the stored columns for reading them."""
    routed = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    routed.write.mode("errorifexists").partitionBy("usable").parquet(path)
    return routed.schema


def read_routed(spark: SparkSession, path: str, schema: StructType, usable: bool) -> DataFrame:
    """One side of a routed folder, empty if it got no rows."""
    return spark.read.schema(schema).parquet(path).where(F.col("usable") == F.lit(usable)).drop("usable")
