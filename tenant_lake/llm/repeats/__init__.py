"""Exact substring deduplication of a corpus using enhanced suffix arrays."""
