"""Readers for Parquet tables and raw census CSV text, and sinks for results."""
