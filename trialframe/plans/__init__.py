"""Batch jobs. Each takes ``(spark, input_dir)`` and returns a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each package's ``qc_sql`` module reimplements its jobs in DuckDB SQL for double programming.
"""
