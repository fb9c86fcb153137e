"""Scalar SQL expression builders.

Each function takes and returns SQL expression strings, using only Spark built-ins. Strings let
document models and rules be defined as plain data, need no session, and work the same way in
`selectExpr`, `where`, `spark.sql` and the lambdas of higher-order array functions.
"""
