"""Batch reports and load jobs, organized by subject area.

A function whose first two parameters are ``(spark, source_dir)`` is a job: it reads the extract in that directory
and returns a DataFrame. Jobs that write tables also take a ``warehouse_dir``, which defaults to a new, empty
warehouse in the shared scratch directory.
"""
