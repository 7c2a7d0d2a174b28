"""Reference implementations of the named queries in DuckDB SQL, used to verify their results independently.

Each ``<query>.sql`` reads the input tables as views and may use the CTEs defined in ``shared_terms.sql``.
The SQL favours clarity and correctness over performance, and is never run on Spark.
"""

from importlib.resources import files

_SHARED_CTES_FILE = "shared_terms"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    names = {
        resource.name.removesuffix(".sql")
        for resource in files(__name__).iterdir()
        if resource.name.endswith(".sql")
    }
    return sorted(names - {_SHARED_CTES_FILE})


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a ``SELECT`` to produce a self-contained statement."""
    return f"{_read_sql_file(_SHARED_CTES_FILE)}SELECT * FROM (\n{select_sql})"


def get_query_sql(query_name: str) -> str:
    """Return the complete SQL statement for a named query."""
    return with_shared_ctes(_read_sql_file(query_name))
