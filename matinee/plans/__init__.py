"""Batch jobs. Each is a function ``job(spark, data_dir, ...)`` that returns a DataFrame.

``data_dir`` holds the input tables (see :class:`matinee.sources.dataset.Dataset`). Jobs that persist
results also take an ``output_dir`` and write to scratch space if it is omitted.
"""
