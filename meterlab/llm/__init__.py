"""Text corpus preparation for LLM training: search, tokenization, deduplication, archives and filtering.

This package is separate from the meter analytics code, which never imports it. See README.md in this directory.
"""
