"""Predefined jobs that run on a retailer's tables.

A job is a function that takes a Spark session and the directory of input tables. Jobs that write
data also take an `output` directory, which defaults to scratch storage that lasts for the lifetime
of the application. Each module has a companion `<module>_sql.py` with equivalent DuckDB queries,
which the tests use as a reference.
"""
