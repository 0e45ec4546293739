"""Vectorised kernels that operate on a single bounded batch. Spark handles partitioning, grouping and joins."""
