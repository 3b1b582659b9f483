"""Batch jobs that read and write files: build stages, exports and transfers."""
