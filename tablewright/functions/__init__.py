"""Scalar expressions, built as Spark SQL strings for ``selectExpr``, ``filter`` and ``expr``.

Operators apply the same expression to dozens of columns. A SQL string takes one Py4J call, whereas
a ``Column`` tree takes several calls per node, which adds up to seconds on a wide table.
"""
