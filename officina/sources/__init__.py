"""Scans of raw inputs: delimited lines, N-Triples, JSON Lines, Parquet."""
