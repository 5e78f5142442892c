"""End-to-end batch jobs.

Every job is a function ``job(spark, data_dir, **parameters) -> DataFrame``
that reads the platform's tables from ``data_dir`` and returns its result
lazily, except jobs whose purpose is to write files: those write, then return
what they wrote, read back.
"""
