"""Named queries over a folder of stored tables.

Each query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
``<name>.parquet`` tables in ``tables_dir`` and runs one job or operator with
the standard parameters below.  Where a query's result can be stated in SQL,
the module also holds that statement as a constant (DuckDB dialect, over
views named after the tables); the tests compare the two.
"""
