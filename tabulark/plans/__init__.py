"""Named jobs over a dataset folder. Each public job takes (spark, location) and returns a DataFrame.

``location`` is the folder holding the tables as ``<name>.parquet``. Where a job has a SQL
statement of the same result (a constant ending in ``_SQL`` next to it), the statement is
written for DuckDB over the same tables registered as views, and serves as an independent check.
"""
