"""Table replacement and merges on Parquet folders.

Spark evaluates lazily and clears an overwrite target before the new rows exist, so a failing
query would destroy the old table. ``replace_table`` therefore writes the result once, to a staging
folder, and then switches the two by renaming. The old table is moved aside, never cleared: if the
switch fails it is moved back. It stays beside the new one as ``<table>.previous-<id>`` for whatever
retention the warehouse has, unless this process wrote it itself; then it is removed. On object
stores, where a rename is a copy, the switch is not atomic, but both versions exist until it is done.

Merges (``merge_latest``, ``insert_new_rows``) are deterministic functions of the old table and the
new rows, so replaying a batch after a failure or a restart gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seriesmart.operators.dedup import latest_per_key
from seriesmart.sinks.schema import ColumnSpec, conform_schema, spark_schema


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), which must be set."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/seriesmart/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


_WRITTEN_HERE: set[str] = set()
"""Table folders that this process has written whole, which it may therefore remove once replaced."""


def _move(spark: SparkSession, source: str, target: str) -> None:
    from_path, fs = _hadoop_path(spark, source)
    to_path, _ = _hadoop_path(spark, target)
    if not fs.rename(from_path, to_path):
        raise OSError(f"cannot move {source} to {target}")


def _switch(spark: SparkSession, staged: dict[str, str]) -> None:
    """Put each staged folder in its target's place; on a failure every old folder is moved back."""
    version = uuid.uuid4().hex[:12]
    undo: list[tuple[str, str]] = []
    own = []
    try:
        for target, new in staged.items():
            if path_exists(spark, target):
                previous = f"{target}.previous-{version}"
                if "=" in target.rsplit("/", 1)[1]:  # a partition's old rows must not stay inside its table
                    table, partition = target.rsplit("/", 1)
                    previous = f"{table}.previous-{version}/{partition}"
                    folder, fs = _hadoop_path(spark, f"{table}.previous-{version}")
                    fs.mkdirs(folder)
                _move(spark, target, previous)
                undo.append((previous, target))
                if target in _WRITTEN_HERE:
                    own.append(previous)
            _move(spark, new, target)
            undo.append((target, new))
    except Exception:
        for moved, back in reversed(undo):
            _move(spark, moved, back)
        raise
    for previous in own:
        _remove_own_staging(spark, previous)
    _WRITTEN_HERE.update(staged)


def _remove_own_staging(spark: SparkSession, path: str) -> None:
    """Remove a folder created by the current call."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    allow_empty: bool = True,
) -> int:
    """Replace the table at ``path`` with ``df``; returns the number of rows loaded.

    With ``allow_empty=False`` an empty result leaves the table untouched and returns 0. Partitioned
    tables are replaced whole (static overwrite), so partitions missing from the result vanish.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    rows = _write_counted(df, staging, partition_by)
    if rows == 0 and not allow_empty:
        _remove_own_staging(spark, staging)
        return 0
    _finish(spark, staging, {path: staging})
    return rows


def _finish(spark: SparkSession, staging: str, staged: dict[str, str]) -> None:
    """Switch, or remove the staging folder and leave the table as it was."""
    try:
        _switch(spark, staged)
    except Exception:
        _remove_own_staging(spark, staging)
        raise


def _write_counted(df: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Write to a path that did not exist and count the rows; on failure remove what it created."""
    counter = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(path)
    except Exception:
        if path_exists(df.sparkSession, path):
            _remove_own_staging(df.sparkSession, path)
        raise
    return int(counter.get.get("rows", 0))


def write_replace(df: DataFrame, path: str, columns: Sequence[ColumnSpec], allow_empty: bool = True) -> int:
    """Conform to the declaration, then replace the table."""
    conformed = conform_schema(df, columns)
    return replace_table(conformed, path, allow_empty=allow_empty)


def write_replace_partitioned(df: DataFrame, path: str, columns: Sequence[ColumnSpec], partition_col: str,
                              files_per_partition: int = 1) -> int:
    """Conform, then truncate and load a table with one partition per value of ``partition_col``.

    Rows are clustered on the partition column first, so each partition holds few files. A NULL
    value gets its own partition. For a partition too large for one task, ``files_per_partition``
    spreads its rows over several tasks by a hash of the row, which stays the same when a task is
    retried.
    """
    conformed = conform_schema(df, columns)
    if files_per_partition > 1:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in conformed.columns]), F.lit(files_per_partition))
        conformed = conformed.repartition(F.col(partition_col), spread)
    else:
        conformed = conformed.repartition(F.col(partition_col))
    return replace_table(conformed, path, partition_by=[partition_col])


def write_replace_inferred(df: DataFrame, path: str) -> int:
    """Replace the table using the result's own column types."""
    return replace_table(df, path)


def read_back(spark: SparkSession, path: str, columns: Sequence[ColumnSpec] | None = None) -> DataFrame:
    """Read a table written here; with a declaration, types, order and comments are restored."""
    if columns is None:
        return spark.read.parquet(path)
    schema = spark_schema(columns)
    return conform_schema(spark.read.schema(schema).parquet(path).select(*[c.name for c in columns]), columns)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> int:
    """Overwrite only the partitions of ``partition_col`` present in ``df``; the others stay.

    The rows are staged first, then each partition's folder is switched, so a failure leaves every
    partition as it was. Returns the number of rows written.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    clustered = df.hint("rebalance", partition_col)  # few files a partition; adaptive execution splits large ones
    if not path_exists(spark, path):
        return _write_counted(clustered, path, [partition_col])
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    rows = _write_counted(clustered, staging, [partition_col])
    folder, fs = _hadoop_path(spark, staging)
    names = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
    _finish(spark, staging, {f"{path}/{name}": f"{staging}/{name}" for name in names})
    _remove_own_staging(spark, staging)
    return rows


def _touched(spark: SparkSession, path: str, incoming: DataFrame, partition_col: str | None) -> DataFrame | None:
    """Stored rows a merge can change: all of them, or only the partitions ``incoming`` touches.

    The touched partition values (a batch's months: a short, calendar-bounded list) are read first
    and applied as a literal filter, so the scan prunes every other partition.
    """
    if not path_exists(spark, path):
        return None
    existing = spark.read.schema(incoming.schema).parquet(path).select(*incoming.columns)
    if partition_col is None:
        return existing
    values = [row[0] for row in incoming.select(partition_col).distinct().collect()]
    known = [v for v in values if v is not None]
    keep = F.col(partition_col).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        keep = keep | F.col(partition_col).isNull()
    return existing.where(keep)


def merge_latest(
    spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str], order: Sequence[str],
    partition_col: str | None = None,
) -> int:
    """Upsert: per key, keep the row with the greatest ``order`` among the table and ``incoming``.

    The result does not depend on how rows were split into merges, and merging the same rows again
    changes nothing. With ``partition_col`` (which the keys must determine) the table is partitioned
    by it and only partitions the new rows touch are read and rewritten. Returns the number of rows
    written.
    """
    existing = _touched(spark, path, incoming, partition_col)
    rows = incoming if existing is None else existing.unionByName(incoming)
    merged = latest_per_key(rows, keys, order)
    if partition_col is None:
        return replace_table(merged, path)
    return replace_partitions(merged, path, partition_col)


def replace_groups(
    spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], partition_col: str | None = None
) -> int:
    """Replace the stored rows of the updated keys with ``updates``, each the group's full new value.

    With ``partition_col`` only the touched partitions are read and rewritten.
    """
    existing = _touched(spark, path, updates, partition_col)
    rows = updates if existing is None else existing.join(updates.select(*keys), on=list(keys), how="left_anti").unionByName(updates)
    if partition_col is None:
        return replace_table(rows, path)
    return replace_partitions(rows, path, partition_col)


def insert_new_rows(
    spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str] | None = None,
    partition_col: str | None = None,
) -> int:
    """Insert-only merge: append rows whose key (or whole row) is not yet in the table.

    ``incoming`` must already hold one row per key. Existing rows are never rewritten, so replaying
    the same batch appends nothing. With ``partition_col``, which the key must determine (true when
    repeated deliveries are copies), the table is partitioned by it and only the stored rows of the
    partitions the new rows touch are compared. Returns the number of rows appended.
    """
    fresh = incoming
    existing = _touched(spark, path, incoming, partition_col)
    if existing is not None:
        if keys:
            fresh = incoming.join(existing.select(*keys), on=list(keys), how="left_anti")
        else:
            fresh = incoming.subtract(existing)
    if partition_col:
        fresh = fresh.hint("rebalance", partition_col)
    counter = Observation(f"appended_{uuid.uuid4().hex[:8]}")
    writer = fresh.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
    return int(counter.get.get("rows", 0))
