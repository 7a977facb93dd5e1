"""Runnable jobs.

Every job takes a SparkSession and the directory of its input tables, and returns a DataFrame.
Jobs that write output also accept ``target``, which defaults to a new directory under
``spark.checkpoint.dir``. The input directory is modified only if it is also passed as the target.

Each ``*_sql`` module provides DuckDB SQL reference implementations of the corresponding module's
jobs, which the tests compare against.
"""
