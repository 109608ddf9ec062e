"""Batch reports, grouped by domain.

Each report is a DataFrame transformation paired with a ``(spark, data_dir)`` entry point that
runs it on the stored tables. A ``.sql`` file named after the entry point holds the equivalent
DuckDB query.
"""
