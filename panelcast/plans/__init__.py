"""Predefined jobs that run on the tables in :mod:`panelcast.sources.tables`.

Each job is a function that takes a SparkSession and the input data directory, and returns its main result.
Jobs that also write tables or reports take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
