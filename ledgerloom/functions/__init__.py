"""Scalar SQL expression helpers.

Each takes and returns a Spark SQL string, for use in ``selectExpr``, ``where`` or ``F.expr``. The tables here are
wide, and one parsed expression per column is far cheaper to build than thousands of ``Column`` calls.
"""
