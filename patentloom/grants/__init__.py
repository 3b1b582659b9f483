"""Splitting and parsing of bulk patent grant XML files, and the datasets derived from them."""
