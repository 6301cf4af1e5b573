"""Table replacement by catalog name.

A new version is written to a folder of its own in the database's location and registered under a
temporary name. Renaming then puts it in the old table's place, so a failed load leaves the old table
as it was. An external table's old files stay for whatever retention the warehouse has; a managed
table, whose files would go with its entry, is kept as ``<table>_previous_<id>``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seriesmart.sinks.schema import ColumnSpec, conform_schema
from seriesmart.sinks.tables import _remove_own_staging, _write_counted, path_exists
from seriesmart.sources.tables import table_path


def register_tables(spark: SparkSession, root: str, database: str, names: Sequence[str]) -> None:
    """Give the Parquet tables of a folder names in a database; tables that do not exist are left out."""
    for name in names:
        if path_exists(spark, table_path(root, name)):
            spark.catalog.createTable(f"{database}.{name}", path=table_path(root, name), source="parquet")


def replace_catalog_table(
    df: DataFrame, database: str, name: str, columns: Sequence[ColumnSpec] = (), partition_by: str | None = None,
    allow_empty: bool = True,
) -> int:
    """Replace a catalog table with ``df`` and return the number of rows loaded.

    Declared columns keep their types and descriptions in the catalog. With ``allow_empty=False`` an
    empty result leaves the table untouched.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex[:12]
    rows = conform_schema(df, columns)
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}-{version}"
    loaded = _write_counted(rows, folder, [partition_by] if partition_by else [])
    if loaded == 0 and not allow_empty:
        _remove_own_staging(spark, folder)
        return 0
    table, new, previous = (f"`{database}`.`{name}{suffix}`" for suffix in ("", f"_new_{version}", f"_previous_{version}"))
    try:
        partitioned = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        spark.sql(f"CREATE TABLE {new} ({rows.schema.toDDL()}) USING parquet {partitioned} LOCATION '{folder}'")
        if partition_by:
            spark.catalog.recoverPartitions(new)
        _switch_names(spark, table, new, previous)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        _remove_own_staging(spark, folder)
        raise
    return loaded


def _switch_names(spark: SparkSession, table: str, new: str, previous: str) -> None:
    """Rename the new table to the old one's name; on a failure the old one gets its name back."""
    replaced = spark.catalog.tableExists(table)
    if replaced:
        spark.sql(f"ALTER TABLE {table} RENAME TO {previous}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    except Exception:
        if replaced:
            spark.sql(f"ALTER TABLE {previous} RENAME TO {table}")
        raise
    if replaced and spark.catalog.getTable(previous).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {previous}")
