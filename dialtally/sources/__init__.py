"""Readers and writers for tables and CSV files."""
