"""Operators for preparing text corpora: deduplication, filtering, scoring, tokens and packing."""
