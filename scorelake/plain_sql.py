"""Reference implementations of the queries in plain DuckDB SQL, not designed to scale.

Each SQL file is named after its query and stored in the ``sql`` directory next to it. The files
document exactly what each query returns, and the tests compare the Spark jobs against them. Where
SQL can express only part of a query, such as a model's input, that part is stored in ``sql/parts``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

_SHARED_TABLES_PATH = Path(__file__).parent / "sql" / "shared_tables.sql"


def load_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL over the source tables, or None if SQL cannot express it."""
    path = _get_sql_dir(query) / f"{query.__name__}.sql"
    return _with_shared_tables(path) if path.exists() else None


def load_partial_sql(query_module: ModuleType, name: str) -> str:
    """Return the named SQL statement from a query module's ``sql/parts`` directory."""
    return _with_shared_tables(_get_sql_dir(query_module) / "parts" / f"{name}.sql")


def _get_sql_dir(query_or_module: Callable | ModuleType) -> Path:
    return Path(inspect.getfile(query_or_module)).parent / "sql"


def _with_shared_tables(path: Path) -> str:
    return f"{_SHARED_TABLES_PATH.read_text()}\nSELECT * FROM (\n{path.read_text()})"
