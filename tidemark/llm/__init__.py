"""Operators for preparing text corpora: identification, scans, quality, dedup, tokens."""
