"""Ingest, profile, clean, split, compare and cluster large tables with Spark."""

__version__ = "0.1.0"
