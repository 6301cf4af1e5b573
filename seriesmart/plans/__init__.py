"""Reports and refresh jobs built from the operators.

Each report is a pure transform over DataFrames (``daily_transactions(blocks, as_of)``) plus a
``*_from_tables(spark, root)`` function that scans the named Parquet tables under ``root`` and applies
it with the default parameters. Writes live in ``plans.refresh``; incremental versions live in
``seriesmart.streaming``. Where a report's result can be stated in SQL, the module carries that SQL
as a constant, used by the tests to check the Spark plan against an independent engine.
"""
