"""Independent DuckDB SQL reference queries for cross-checking the output of each Spark job.

Each file is named after the result it computes. A query reads the input tables and the results of
the other queries listed in its ``-- uses:`` header.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    return with_dependencies(_read(name))


def with_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as common table expressions."""
    ctes: dict[str, str] = {}

    def add_dependencies(query: str) -> None:
        header = re.match(r"-- uses: (.*)", query)
        for name in header[1].split(", ") if header else ():
            if name not in ctes:
                add_dependencies(_read(name))
                ctes[name] = _read(name)

    add_dependencies(sql)
    ctes["result"] = sql
    cte_sql = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
