"""Session settings suited to the reports on large inputs.

The reports only need the defaults to be correct; these settings make the shuffles fit the data.
Adaptive execution coalesces small shuffle partitions, splits skewed ones and turns joins whose
smaller side turns out small at runtime into broadcasts, so the static partition count only has to be
large enough for the biggest stage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LARGE_INPUT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """A starting shuffle partition count for an input size; adaptive execution coalesces the rest."""
    return max(minimum, -(-input_bytes // target_partition_bytes))


def apply_large_input_conf(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Set the settings above on a running session (all are runtime SQL settings)."""
    for key, value in LARGE_INPUT_CONF.items():
        spark.conf.set(key, value)
    if input_bytes:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return spark
