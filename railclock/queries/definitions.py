"""Reference SQL definitions, in DuckDB's dialect, against which the jobs are tested.

Each file in ``sql/`` is one ``SELECT`` over the raw tables. Its header may declare
dependencies with ``-- uses: a, b`` to query other files as if they were views.
"""

import re
from importlib.resources import files

SQL_FOLDER = files("railclock.queries") / "sql"
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(entry.name.removesuffix(".sql") for entry in SQL_FOLDER.iterdir())


def load_definition(name: str) -> str:
    """Load the named SQL definition with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(sql: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\w+", " ".join(USES_PATTERN.findall(query))):
            if name not in dependencies:
                collect_dependencies(_read_sql(name))
                dependencies[name] = _read_sql(name)

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _read_sql(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
