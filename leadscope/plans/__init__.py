"""Whole jobs and named reports over a folder of tables.

Each public function takes ``(spark, folder)``, reads the tables it needs
from ``<folder>/<name>.parquet`` and returns a lazy DataFrame (or runs a
job and returns its stored result).
"""
