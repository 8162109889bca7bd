"""Reference SQL definitions of the queries, stored in ``sql`` directories next to their implementations.

They target DuckDB and favour clarity over speed. A file that depends on other definitions
declares them on its first line, such as ``-- uses: sku_hierarchy``.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions in the library."""
    return set(_find_sql_files())


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return the named definition as one statement over the source tables, with its dependencies as CTEs."""
    sql_files = _find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def _find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
