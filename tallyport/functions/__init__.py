"""Scalar business rules as Spark SQL expressions.

Every function takes column names or other expressions as strings and returns a SQL string, for use
in ``selectExpr``, ``where``, ``functions.expr`` or ``spark.sql``. A line report has a few thousand
expression nodes; as strings they reach the JVM in one call instead of several calls per node.
"""
