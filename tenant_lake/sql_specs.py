"""Load the DuckDB reference SQL that most queries have in a ``sql`` directory next to their code.

The SQL shares no logic with the Spark code and is not meant to scale. It specifies each query's
expected output as simply as possible, and tests compare the two. A statement can reference another
by file name, and can use ``json_string(json, path)`` to extract a value only if it is a JSON string.
A first line of ``-- With a as b.`` substitutes a for b throughout the statement's dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_JSON_STRING_PATTERN = re.compile(r"json_string\(([\w.]+), ('[^']*')\)")
_SUBSTITUTION_PATTERN = re.compile(r"\A-- With (\w+) as (\w+)\.")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql(name: str) -> bool:
    return name in _load_statements()


def sql_for(name: str) -> str:
    """Return the named query as one statement over the input tables, with dependencies as CTEs."""
    return with_definitions(_load_statements()[name])


def with_definitions(statement: str) -> str:
    """Inline the named queries that ``statement`` depends on as CTEs and expand ``json_string``."""
    ctes: dict[str, str] = {}
    substitutions = {old: new for new, old in _SUBSTITUTION_PATTERN.findall(statement)}

    def add_cte(name: str, sql: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if has_sql(dependency) and dependency not in ctes:
                add_cte(
                    dependency,
                    _load_statements()[substitutions.get(dependency, dependency)],
                )
        ctes[name] = sql

    add_cte("stated_result", statement)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return _JSON_STRING_PATTERN.sub(
        r"(CASE WHEN json_type(\1, \2) = 'VARCHAR' THEN json_extract_string(\1, \2) END)",
        f"WITH {definitions}\nSELECT * FROM stated_result",
    )
