"""Readers and writers for tables, raw exports, packed files and intermediate data."""
