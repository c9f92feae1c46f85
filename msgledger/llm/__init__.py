"""Operators for preparing text corpora: sharding, packing, filtering, deduplication and tokens."""
