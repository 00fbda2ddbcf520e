"""DuckDB SQL reference implementations that tests compare with each query's results.

They favor readability over scalability, using global windows, cross joins and full text scans.
A file can select from other files by name after listing them in a `-- uses:` directive. A `${name}`
placeholder inlines another file's full statement, which then reads the input tables as redefined
by the enclosing query.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return (resources.files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained query for `name` over the input tables, with dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _PLACEHOLDER.sub(lambda match: f"({build_statement(match.group(1))})", query)


def _text(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    direct_deps = [
        dep for line in _USES_DIRECTIVE.findall(_text(name)) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
