"""Readers: stored tables, newline-delimited JSON lines and JSON array files."""
