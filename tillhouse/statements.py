"""Reference SQL in the DuckDB dialect, used to cross-check query results."""

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load the statement ``name`` from the ``sql`` directory of ``tillhouse.<package>``."""
    return (
        files(f"tillhouse.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
