"""Readers for dumps, block files, metrics logs and Parquet tables."""
