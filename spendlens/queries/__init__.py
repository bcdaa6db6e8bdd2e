"""Ready-to-run jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables also accept a ``workspace``, which defaults to a scratch workspace. Each
module has a companion ``_sql`` module with equivalent DuckDB queries, which the tests use as
reference implementations.
"""
