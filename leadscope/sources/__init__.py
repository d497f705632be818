"""Readers and writers: parquet tables, raw delivery files, model and score stores."""
