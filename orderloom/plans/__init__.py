"""Batch jobs for loading, KPIs, store maintenance, audits and reports.

Each module defines DataFrame transformations, followed by ``*_job`` entry points that take
``(spark, data_dir)`` and apply them to the Parquet tables in that directory. Jobs never modify
``data_dir``; those that write take an ``output`` path, which defaults to a new path in the shared
directory.
"""
