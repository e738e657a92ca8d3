"""Readers and writers for input tables, CSV feeds, published tables and exported files."""
