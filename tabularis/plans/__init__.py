"""Stroke-screening jobs.

Each public job takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``, and returns a DataFrame.  Jobs that the screening team
runs end to end (``*_job``) also accept an ``output_dir`` and then write
their side tables there as Parquet.
"""
