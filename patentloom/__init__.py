"""Spark pipelines that load raw bulk patent data into a store and build reports and models."""

__version__ = "0.1.0"
