"""Batch and streaming jobs. Each module also defines built-in queries that read their input tables from a directory."""
