"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The folder contains up to three Parquet tables, described in ``inputs``. Queries that write tables use a new
subfolder of the shared working folder. Where a result can be expressed in SQL, a ``*_SQL`` constant next to
the query provides an independent DuckDB reference implementation that the tests compare it against.
"""
