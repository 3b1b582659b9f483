"""Queries, merges and summaries for the six store tables."""
