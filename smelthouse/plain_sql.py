"""Reference implementations of each query in single-node SQL (DuckDB dialect).

The statements are stored in the ``sql`` folder next to each query's code, and the tests compare Spark results
against them. They can be composed in two ways. A ``-- uses: a b`` line includes statements ``a`` and ``b``
as CTEs. ``${a}`` inlines ``a`` with its dependencies, so that it reads any source tables that the enclosing
statement has redefined.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template

_DEPENDENCY_PREFIX = "-- uses:"


def plain_sql(name: str) -> str:
    """Build a self-contained statement over the source tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_render_statement(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_render_statement(name)})"
        if ctes
        else _render_statement(name)
    )


def statement_names() -> list[str]:
    return sorted(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _render_statement(name: str) -> str:
    template = Template(_load_statements()[name])
    return template.substitute(
        {
            placeholder: plain_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    declarations = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in _load_statements()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    direct_deps = " ".join(declarations).split()
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )
