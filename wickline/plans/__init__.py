"""Predefined queries over a snapshot: a directory with one ``<name>.parquet`` per input table.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Snapshots are read-only:
a query that runs a job uses its own working store. Each module has a companion ``<module>_sql``
with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
