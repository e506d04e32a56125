"""Helpers that render Python values and column names as Spark SQL."""

from collections.abc import Iterable, Mapping
from datetime import date


def sql_literal(value: str | bool | int | float | date | None) -> str:
    """Render ``value`` as a SQL literal. Floats become doubles without loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def sql_literal_list(values: Iterable) -> str:
    """Render values as comma-separated literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(sql_literal(value) for value in values)


def quoted(column: str) -> str:
    """Backtick-quote a column name so that it is safe to use in a SQL string."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Render column names as a comma-separated list of quoted identifiers."""
    return ", ".join(quoted(column) for column in columns)


def map_lookup(
    value: str, mapping: Mapping, default: str | int | float | None = None
) -> str:
    """Build a CASE expression that looks up ``value`` in a small constant mapping."""
    branches = " ".join(
        f"WHEN {sql_literal(key)} THEN {sql_literal(result)}"
        for key, result in mapping.items()
    )
    return (
        f"CASE {value} {branches} ELSE {sql_literal(default)} END"
        if branches
        else sql_literal(default)
    )
