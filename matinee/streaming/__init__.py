"""Streaming jobs, each with the signature ``job(spark, data_dir, output_dir, pace=...)``.

Each job processes the data that arrived since its last run with the same ``output_dir`` and returns its
output table. Jobs use no watermarks: late rows are never dropped and duplicates are never counted twice.
"""
