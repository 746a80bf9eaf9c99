"""Reference implementations of the queries in plain DuckDB SQL.

Each package's ``sql`` directory has one file per deterministic query. The files use the views in
``plans/sql/shared_views.sql`` and favour clarity and correctness over performance; tests compare each query
against its reference SQL.
"""

from importlib import resources

_PACKAGES = ("plans", "jobs", "streaming", "models")
_SHARED_VIEWS_NAME = "shared_views"


def _read_sql_files() -> dict[str, str]:
    sql_dirs = [resources.files("ordermart") / package / "sql" for package in _PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def with_shared_views(statement: str) -> str:
    """Prepend the shared views as CTEs so that the statement depends only on the source tables."""
    return f"WITH RECURSIVE\n{_read_sql_files()[_SHARED_VIEWS_NAME]}\nSELECT * FROM (\n{statement}\n)"


def load_specifications() -> dict[str, str]:
    """Return the available reference SQL by query name, as self-contained statements over the source tables."""
    return {
        name: with_shared_views(sql)
        for name, sql in sorted(_read_sql_files().items())
        if name != _SHARED_VIEWS_NAME
    }
