"""Predefined plans that run on a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory stores each table as `<name>.parquet`. Plans that also write data accept an optional `output` path and
default to a new location in the shared directory. Plans never modify their inputs.

`sql/` contains DuckDB SQL reference implementations of many plans, which the tests compare results against.
"""
