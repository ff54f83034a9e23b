"""End-to-end jobs over a data folder holding the store's tables.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns a DataFrame. Jobs that store results write them under
:func:`shopflow.session.job_output` and return what they stored.
"""
