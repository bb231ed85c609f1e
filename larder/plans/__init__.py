"""Named queries over a data directory. Each is a function of (spark, data_dir) that returns a DataFrame.

A query that writes data runs the same job as production, with its output in the shared scratch directory.
Where a query can be expressed in SQL, `sql/<query>.sql` holds the DuckDB equivalent, and the tests compare the results.
"""
