"""Row-level expression builders.

The builders take and return Spark SQL expression strings; wrap the result in ``F.expr``. Strings compose
inside SQL lambdas, and one definition serves both the DataFrame operators and the SQL functions.
"""
