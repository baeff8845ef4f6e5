"""Operators for preparing text corpora: filtering, deduplication, mixing, search and encoding."""
