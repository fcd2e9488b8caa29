"""Reference queries, in DuckDB SQL, that define the expected output of plans.

A file can declare dependencies on other files with a leading ``-- uses: a, b`` comment. These are
prepended to the query as common table expressions (CTEs).
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by definition name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def sql_definition(name: str) -> str:
    """Build a single SQL statement that computes ``name`` from the exported tables."""
    queries = {}
    _collect_dependencies(name, list_definition_files(), queries)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(
    name: str, paths: dict[str, Path], queries: dict[str, str]
) -> None:
    sql = paths[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            if dependency not in queries:
                _collect_dependencies(dependency, paths, queries)
    queries[name] = sql
