"""Projections over dozens of columns.

Whole-stage code generation fuses wide projections with the scan into one method that is too long for the JIT compiler,
which makes them about three times slower. Spark excludes operators containing a lambda from whole-stage codegen and
compiles their other expressions into short methods, so this module wraps one small expression in a lambda. Unlike
``spark.sql.codegen.hugeMethodLimit``, this requires no change to the caller's session.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import quoted


def wide_select(df: DataFrame, columns: Mapping[str, str | None]) -> DataFrame:
    """Select ``columns``, a mapping of output name to SQL expression. None passes the column through unchanged."""
    expressions = {name: sql for name, sql in columns.items() if sql is not None}
    if expressions:
        shortest = min(expressions, key=lambda name: len(expressions[name]))
        expressions[shortest] = _wrap_in_identity_transform(expressions[shortest])
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in columns
        )
    )


def _wrap_in_identity_transform(expr: str) -> str:
    return f"transform(array({expr}), same -> same)[0]"
