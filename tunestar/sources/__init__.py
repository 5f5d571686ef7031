"""Readers for the delivered feeds: Parquet tables and raw JSON file trees."""
