"""Built-in queries over a data directory, grouped by topic. Each is a function ``(spark, data_dir) -> DataFrame``.

A query reads its input tables, applies an operator or runs a job, and returns the result. Any job output
is written to a scratch directory; call the job directly to persist it.

Each topic package includes ``.sql`` files with equivalent DuckDB queries. The tests use them as reference
implementations to verify the results.
"""
