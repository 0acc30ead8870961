"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet`` and is never modified. Queries that run
a job use an isolated warehouse in the scratch directory, so they serve as a dry run of that job.
Each module has a matching ``*_sql.py`` with equivalent DuckDB SQL used by the tests.
"""
