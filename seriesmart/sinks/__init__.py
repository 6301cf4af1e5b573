"""Declared schemas, staged table replacement, keyed merges and the load audit."""
from seriesmart.sinks.tables import (
    insert_new_rows,
    merge_latest,
    read_back,
    replace_groups,
    replace_partitions,
    replace_table,
    scratch_path,
    shared_folder,
    write_replace,
    write_replace_inferred,
    write_replace_partitioned,
)

__all__ = [
    "insert_new_rows",
    "merge_latest",
    "read_back",
    "replace_groups",
    "replace_partitions",
    "replace_table",
    "scratch_path",
    "shared_folder",
    "write_replace",
    "write_replace_inferred",
    "write_replace_partitioned",
]
