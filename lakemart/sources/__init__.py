"""Readers and writers for TSV exports, Parquet inputs and stored tables."""
