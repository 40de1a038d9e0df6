"""Batch jobs: each takes a session and an extract folder, and returns its result as a DataFrame.

Jobs that write take an ``output`` folder. If it is omitted, they write to scratch space that lasts
for the lifetime of the Spark application. The ``*_sql`` modules compute the same results in DuckDB
SQL and serve as independent reference implementations for tests.
"""
