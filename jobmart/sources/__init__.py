"""Readers and writers for Parquet tables, landed page files, published outputs and databases."""
