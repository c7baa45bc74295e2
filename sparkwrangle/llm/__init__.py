"""Operators for preparing text corpora: filtering, deduplication, search, scoring and encoding."""
