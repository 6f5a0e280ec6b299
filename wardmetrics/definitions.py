"""Reference SQL definitions for validating query results with DuckDB on small datasets.

Each definition lives in a ``sql`` directory next to its query's code and is written for clarity
rather than scale. A statement references input tables by name and declares its dependencies on
other statements in a ``-- uses: a, b`` comment.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_sql_definition(name: str) -> bool:
    return name in _load_statements()


def get_sql_definition(name: str) -> str:
    """Return the SQL for ``name``, with its transitive dependencies included as CTEs."""
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        deps[current] = re.findall(
            r"\w+", " ".join(_USES_PATTERN.findall(_load_statements()[current]))
        )
        pending += [dep for dep in deps[current] if dep not in deps]
    sorted_names = TopologicalSorter(deps).static_order()
    ctes = [
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in sorted_names
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
