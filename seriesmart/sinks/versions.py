"""Publishing a report as whole versions under one catalog name.

Every version is written to a folder of its own and becomes visible when the view with the report's name
is pointed at it, by a single change of the catalog. A reader has either the old view or the new one, and
no file of either is ever touched, so it always gets one whole version. ``<name>_versions`` shows all
versions side by side.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesmart.sinks.tables import _write_counted


def _point(spark: SparkSession, view: str, query: str) -> None:
    """Define the view, or change its definition in place: replacing it would drop it for a moment."""
    verb = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{verb} VIEW {view} AS {query}")


def publish_version(report: DataFrame, database: str, name: str, version: date, folder: str) -> int:
    """Publish the report's rows as a version and return their number.

    The name shows the version published last. Publishing a version again replaces it. If anything fails
    before the name is switched, it goes on showing the version before.
    """
    spark, folder, edition = report.sparkSession, folder.rstrip("/"), f"edition-{uuid.uuid4().hex[:12]}"
    path, versions = f"{folder}/version={version}/edition={edition}", f"`{database}`.`{name}_versions`"
    rows = _write_counted(report, path, [])
    editions = {str(version): edition}
    if spark.catalog.tableExists(versions):
        stored = spark.table(versions).select("version", "edition").distinct().collect()
        editions = {str(row.version): row.edition for row in stored} | editions
    kept = " OR ".join(f"(version = DATE'{day}' AND edition = '{name}')" for day, name in sorted(editions.items()))
    _point(spark, versions, f"SELECT * FROM parquet.`{folder}` WHERE {kept}")
    _point(spark, f"`{database}`.`{name}`", f"SELECT * FROM parquet.`{path}`")
    return rows


def read_versions(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The rows of all versions, each with the ``version`` it belongs to."""
    return spark.table(f"`{database}`.`{name}_versions`").drop("edition")
