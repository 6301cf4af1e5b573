"""seriesmart: report-ready time series from event tables, stored JSON feeds and CSV files.

Every operator is a plain function over Spark DataFrames or Columns, so pipelines compose with
``DataFrame.transform`` and Catalyst optimizes the whole plan: filters reach the Parquet scan,
aggregations run in two phases, and nothing passes through the Python driver.

Subpackages:

- ``functions``: column-level helpers (UTC dates, the refresh clock, numeric coercion, JSON documents).
- ``sources``: table, CSV and stored-response scans, response validation and JSON decoders.
- ``operators``: time filters, period rollups, keyed deduplication, year-on-year change, joins
  and approximate aggregates.
- ``sinks``: declared schemas, staged table replacement, merges and the load audit.
- ``plans``: the reports and refresh jobs built from the operators.
- ``streaming``: incremental versions of the rollups, merges and the response ingest.
- ``session``: settings for large inputs; ``python -m seriesmart`` runs refreshes and reports.
"""

__version__ = "0.1.0"
