"""Operators that turn crawled documents into training data for language models.

Nothing else in the library imports this subpackage. The modules here build Spark jobs; those in
``kernels`` contain the vectorized code that runs inside tasks, one bounded batch at a time.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Words are delimited by ASCII
whitespace. An operator that adds columns overwrites any input columns with the same names.
"""
