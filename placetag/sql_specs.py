"""DuckDB reference queries that the tests use to validate the Spark results.

Each is stored next to its Spark query as ``<name>.sql`` and refers to the study tables by name. They favor
clarity, using brute force where that is clearest, and share no code with the Spark jobs. A ``-- needs: a, b``
line declares dependencies, making the results of ``a.sql`` and ``b.sql`` available under those names.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    needs_match = re.search(r"^-- needs: (.*)$", _load_statements()[name], re.MULTILINE)
    graph = {name: needs_match[1].split(", ") if needs_match else []}
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph


def has_sql_spec(name: str) -> bool:
    return name in _load_statements()


def build_sql_spec(name: str) -> str:
    """Build a self-contained statement for ``<name>.sql``, including its dependencies as CTEs."""
    order = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_statements()[cte_name]})"
        for cte_name in order
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
