"""Predefined jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Business parameters are keyword arguments with defaults from :mod:`tillcast.defaults`. Jobs that write output accept
an ``output_dir``; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with single-node reference SQL for its exact (non-approximate) jobs.
The tests compare job results against these queries.
"""
