"""Structured Streaming jobs, one per module.

Each module provides ``start(spark, job, ...)``, which returns the running queries, and a function
taking ``(spark, data_dir)`` that runs the job over stored tables and returns its output.
"""
