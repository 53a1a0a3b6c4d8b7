"""Reference implementations of the queries in DuckDB SQL, used to cross-check their results.

Each query's statement is in a ``.sql`` file of the same name next to its module. The statements favour
clear correctness over performance and share the CTEs defined by the files in this folder.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def _sql_file_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def _shared_relations(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that ``sql`` references, in dependency order."""
    ctes: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        cte_path = Path(__file__).with_name(f"{name}.sql")
        if cte_path.exists():
            body = cte_path.read_text(encoding="utf-8")
            ctes |= _shared_relations(body) | {name: body}
    return ctes


def has_sql_statement(query: Callable) -> bool:
    """Return whether the query has reference SQL. Estimates and models cannot be reproduced in SQL."""
    return _sql_file_path(query).exists()


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that a SELECT references, so that it depends only on the raw tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _shared_relations(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def load_sql_statement(query: Callable) -> str:
    """Load the query's reference SQL as a single SELECT over the raw tables."""
    return prepend_shared_ctes(_sql_file_path(query).read_text(encoding="utf-8"))
