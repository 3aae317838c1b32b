"""Readers for source data: CSV feeds, archived deliveries and typed Parquet extracts."""
