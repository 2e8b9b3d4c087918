"""Spark SQL expression builders for timestamp arithmetic, strict string and JSON parsing, and statistics.

Each function takes and returns SQL strings for use with ``selectExpr``, ``where`` or ``F.expr``. The tables
have hundreds of columns, and a SQL string needs one Py4J call to the JVM, whereas each ``Column``
operator needs about a dozen.
"""
