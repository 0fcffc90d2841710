"""Load the reference SQL that defines each job's expected output.

Each job has a ``.sql`` file next to its code. It is written for DuckDB, favors simplicity over
scalability, and queries views named after the input tables. Tests compare its result with the job's.

A file declares its dependencies in a ``-- Uses:`` comment. An ``-- Over: table = file`` comment
overrides an input table, so that the dependencies read the result of that file instead.
"""

from functools import cache
from pathlib import Path


def load_sql(name: str) -> str:
    """Return the query in ``<name>.sql`` with its dependencies included as common table expressions."""
    overrides = [entry.split(" = ") for entry in _parse_header_list(name, "Over")]
    ctes = {table: load_sql(source) for table, source in overrides}
    ctes |= {
        dep: load_sql(dep) if _parse_header_list(dep, "Over") else _text(dep)
        for dep in _resolve_dependencies(name)
    }
    if not ctes:
        return _text(name)
    definitions = ", ".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{_text(name)})"


def _resolve_dependencies(name: str) -> list[str]:
    """Return a file's transitive dependencies, each listed after its own dependencies."""
    ordered_deps = []
    for dep in _parse_header_list(name, "Uses"):
        ordered_deps += (
            [dep]
            if _parse_header_list(dep, "Over")
            else [*_resolve_dependencies(dep), dep]
        )
    return ordered_deps


def _parse_header_list(name: str, header: str) -> list[str]:
    prefix = f"-- {header}: "
    lines = [
        line.removeprefix(prefix)
        for line in _text(name).splitlines()
        if line.startswith(prefix)
    ]
    return [entry for line in lines for entry in line.split(", ")]


@cache
def _text(name: str) -> str:
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
