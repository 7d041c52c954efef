"""Reference SQL for the built-in queries, written for DuckDB using the same table names.

Each definition is in the `sql` directory of its query's package. The SQL uses naive joins and recursion,
which keeps it readable and independent of the Spark implementation that the tests compare it with.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return a built-in query's reference SQL, or None if its result is approximate, random or model-based."""
    package, _, _ = query.__module__.rpartition(".")
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
