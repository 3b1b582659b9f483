"""Readers and writers for delimited text, XML directories, Parquet tables and databases."""
