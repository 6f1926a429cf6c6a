"""Reference SQL definitions of the query results.

Each package has one `sql/<name>.sql` file per result, written in DuckDB's dialect over the raw tables.
The files favour clarity over speed, and the tests validate the Spark jobs against them. A
`-- uses: a, b` line declares dependencies on other files, which become CTEs with the same names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def definition_files() -> dict[str, Path]:
    """Map each result name to the path of its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for the named result."""
    return with_definitions(definition_files()[name].read_text(encoding="utf-8"))


def with_definitions(statement: str) -> str:
    """Prepend the direct and transitive dependencies of `statement` as CTEs."""
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in dependencies:
                body = definition_files()[name].read_text(encoding="utf-8")
                resolve_dependencies(body)
                dependencies[name] = body

    resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
