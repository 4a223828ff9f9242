"""DuckDB reference queries that the tests compare job output against.

Each file is named after its job. `$name` inlines another file, and a `-- uses:` line lists the
files to include as CTEs.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (path.name for path in _FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _render_sql(name: str) -> str:
    path = _FOLDER / f"{name}.sql"
    template = (path if path.is_file() else _FOLDER / "shared" / path.name).read_text()
    return re.sub(r"\$(\w+)", lambda match: "\n" + _render_sql(match[1]), template)


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a file and its transitive dependencies by name, in topological order."""
    sql, ctes = _render_sql(name), {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return {**ctes, name: sql}
