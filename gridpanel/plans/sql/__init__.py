"""Independent DuckDB SQL reference implementations of the plans under the default settings.

Each file contains one query and is named after its result. A first line ``-- uses: a, b``
declares the other files it reads as tables. Tests compare plan output against these queries.
"""

from __future__ import annotations

from importlib.resources import files

USES_DIRECTIVE = "-- uses:"


def names() -> set[str]:
    """Return the names of all SQL files, without the extension."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} as (\n{query})"
        for cte_name, query in _load_with_dependencies(name).items()
    )
    return f"with {ctes}\nselect * from {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    query = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    header = query.partition("\n")[0]
    dependencies = {}
    if header.startswith(USES_DIRECTIVE):
        for dependency_name in header.removeprefix(USES_DIRECTIVE).split(","):
            dependencies |= _load_with_dependencies(dependency_name.strip())
    return dependencies | {name: query}
