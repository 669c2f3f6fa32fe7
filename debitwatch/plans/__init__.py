"""Built-in jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write tables also take ``warehouse_dir``. Rerunning with the same directory resumes from
its stored state; if it is omitted, a new warehouse is created in the cluster's shared directory.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding jobs. The SQL is
written for clarity rather than scale, and the tests compare job output against it.
"""
