"""Runnable jobs: each takes a SparkSession and the folder of raw input tables.

A job reads the raw tables it needs, runs the library's operators and
returns the resulting DataFrame.  Jobs that load data write their staged
tables, quarantine tables and state under a new folder in the session's
``spark.checkpoint.dir`` and return what they stored, read back.
"""
