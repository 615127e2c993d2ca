"""Column expression builders that return Spark SQL strings.

Each function takes column names or other builders' output and returns SQL for
``selectExpr``, ``where``, ``F.expr`` or ``spark.sql``. Expressions run entirely in the JVM, and a
large expression needs a single JVM call instead of one per operator.
"""
