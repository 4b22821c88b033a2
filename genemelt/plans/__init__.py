"""Predefined jobs that run on a dataset directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data use ``output``,
which defaults to a new directory under ``spark.checkpoint.dir``.

Where a job's result can be expressed in SQL, a ``*_SQL`` constant next to the job holds a DuckDB
reference query, and the tests compare the two results.
"""
