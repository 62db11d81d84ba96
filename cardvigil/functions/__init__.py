"""Domain-specific scalar and aggregate expressions.

Each function takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where``,
``functions.expr`` or ``spark.sql``. The expressions use only built-in functions.
"""
