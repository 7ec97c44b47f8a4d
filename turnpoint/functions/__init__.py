"""Spark SQL expression builders.

Every builder takes and returns SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``. The
study's tables have up to a hundred derived columns. SQL strings send a whole projection to the JVM
at once, whereas the equivalent tree of ``Column`` objects takes thousands of Py4J calls.
"""
