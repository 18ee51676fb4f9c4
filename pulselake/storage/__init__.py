"""Parquet table definitions, write operations and shared scratch storage."""
