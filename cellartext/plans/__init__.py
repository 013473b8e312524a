"""Batch jobs.

A job is a function ``(spark, data_dir) -> DataFrame``. Jobs that also write tables take an
optional ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
