"""Named queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Input tables are declared in `sources.tables`. A query that runs a job gives it a new scratch
directory under `spark.checkpoint.dir`. The `_sql` modules provide reference implementations in
plain DuckDB SQL, which the tests compare results against.
"""
