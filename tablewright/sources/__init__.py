"""Readers and writers for source tables, CSV files, databases and job outputs."""
