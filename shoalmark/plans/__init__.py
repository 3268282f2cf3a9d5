"""Named queries: functions of ``(spark, data_dir)`` that read the input tables and return a DataFrame.

Queries that run a job also accept a ``lake_dir`` for its output, which defaults to a temporary directory. Companion
``*_sql`` modules provide equivalent DuckDB reference queries where possible, and the tests compare the results.
"""
