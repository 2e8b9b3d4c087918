"""Readers and writers for tables, delivered CSV files, JSON requests and score files."""
