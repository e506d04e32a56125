"""Reference DuckDB SQL definitions of the queries, written for clarity rather than scale.

Each lives in a ``sql`` folder next to the code it describes, and the tests compare their results. ``${name}``
references the result of ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Return a single statement over views named after the input tables, with includes expanded into CTEs."""
    ctes: dict[str, str] = {}

    def expand_includes(definition_name: str) -> str:
        sql = _SQL_FILES[definition_name].read_text(encoding="utf-8")
        for include_name in _INCLUDE_PATTERN.findall(sql):
            if include_name not in ctes:
                ctes[include_name] = expand_includes(include_name)
        return _INCLUDE_PATTERN.sub(r"\1", sql)

    body = expand_includes(name)
    if not ctes:
        return body
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{body})"
