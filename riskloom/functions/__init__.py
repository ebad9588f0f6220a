"""Scalar SQL expression builders.

Each takes and returns Spark SQL strings, for use with `selectExpr` or `expr`. Loan tables have about a
hundred columns, and a SQL string reaches the JVM in one call, whereas a `Column`
tree needs several calls per node.
"""
