"""Scalar expression helpers for grid geometry, UTC time arithmetic and speeds.

Apart from `columns.with_columns_computed_once`, they take and return Spark SQL expression strings
for `selectExpr`, `where` or `F.expr`. All use only built-in functions, are independent of the
session time zone and work with ANSI mode on or off.
"""
