"""Jobs that apply operators to specific tables with dataset-specific settings.

A job is a function of ``(spark, data_dir)`` that returns its main result. Jobs that also write
tables, reports or models take an ``output_dir``; see ``tablewright.sources.outputs.Outputs``.

Each module has a companion ``<module>_sql`` with DuckDB reference queries for its deterministic
results. The tests compare the two.
"""
