"""Load the DuckDB reference SQL in ``sql/``, which tests use to validate the corpus queries."""

from pathlib import Path


def get_sql_statement(query_name: str) -> str:
    """Return the reference SQL for the named query."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text("utf-8")
