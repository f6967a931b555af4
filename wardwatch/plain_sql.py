"""Reference DuckDB SQL that defines each query's expected result. Used by comparison tests; no job runs this SQL."""

from collections.abc import Callable
from importlib.resources import files


def load_query_sql(query: Callable) -> str | None:
    """Read the ``.sql`` file named after the query from its package, or return None if there is no such file."""
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
