"""Named queries over a data directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output also take
an optional path, which defaults to a scratch path that exists for the duration of the run.
The `*_sql` modules contain equivalent DuckDB SQL, used as reference implementations in tests.
"""
