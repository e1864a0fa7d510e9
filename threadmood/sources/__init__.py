"""Readers and writers: Parquet tables, JSON Lines dumps, CSV labels and reports, saved models."""
