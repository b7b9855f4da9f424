"""Predefined queries: functions that take `(spark, data_dir)` and read a directory of `NAME.parquet` tables.

Queries that run a job use a temporary warehouse in the session's checkpoint directory and return
what the job wrote there. The input tables are never modified. Each `*_sql` module reimplements
the corresponding query module in DuckDB SQL, as an independent check of its results.
"""
