"""DuckDB reference SQL that the named queries are tested against, written for clarity rather than scale.

Each file contains one statement over views named after the exported tables. A ``-- uses: a, b`` directive
includes other files as CTEs with the same names, and ``a=c`` substitutes file ``c`` for ``a``, including
in dependencies resolved later. The ``parts`` directory contains CTEs shared by several queries, and the
exact baselines used to validate estimates.
"""

import re
from importlib.resources import files

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read(name: str, ctes: dict[str, str]) -> str:
    """Return a file's SQL, recursively adding its dependencies to ``ctes``."""
    query_path = files(__name__) / f"{name}.sql"
    shared_path = files(__name__) / "parts" / f"{name}.sql"
    sql = (query_path if query_path.is_file() else shared_path).read_text(
        encoding="utf-8"
    )
    for directive in USES_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            cte_name, _, replacement = dependency.partition("=")
            if cte_name not in ctes:
                ctes[cte_name] = _read(replacement or cte_name, ctes)
    return sql


def statement(name: str) -> str:
    """Return ``<name>.sql`` as a self-contained statement, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    sql = _read(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql
