"""Operators for preparing text corpora: filtering, deduplication, mixing and sharding."""
