"""DuckDB SQL equivalents of the named queries.

``<query>.sql`` may begin with a ``-- uses: a, b`` header to include the shared statements ``shared/a.sql`` and
``shared/b.sql`` as the CTEs ``a`` and ``b``.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL equivalent."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def get_equivalent_sql(query_name: str) -> str | None:
    """Return a self-contained SQL statement for the query, or None if it has no SQL equivalent."""
    return (
        inline_shared_sql(_read_sql(query_name))
        if query_name in list_sql_queries()
        else None
    )


def inline_shared_sql(sql: str) -> str:
    """Recursively inline the shared statements listed in the ``-- uses:`` header as CTEs."""
    if not sql.startswith(_USES_PREFIX):
        return sql
    cte_names, _, statement = sql.removeprefix(_USES_PREFIX).partition("\n")
    ctes = (
        f"{name} AS ({inline_shared_sql(_read_sql(f'shared/{name}'))})"
        for name in map(str.strip, cte_names.split(","))
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM ({statement})"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
