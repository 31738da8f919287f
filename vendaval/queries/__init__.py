"""Job entry points: functions that take `(spark, data_dir)` and return the job's result.

`data_dir` is a read-only data folder (see `sources.dataset`). Jobs that write tables work on
copies in a scratch workspace. Where a module's results can be expressed in SQL, its sibling
`<module>_sql` provides DuckDB reference queries as an independent check.
"""
