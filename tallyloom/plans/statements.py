"""Reference DuckDB statements in ``sql/``, used by the tests to validate the named queries."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

STOP_WORDS_PLACEHOLDER = "$stop_words"


def sql_statements(stop_words: Sequence[str] | None = None) -> dict[str, str]:
    """Return the available SQL statements, keyed by query name.

    Statements that need Spark's stop words are omitted unless ``stop_words`` is provided.
    """
    files = sorted(Path(__file__).parent.glob("sql/*.sql"))
    statements = {file.stem: file.read_text("utf-8") for file in files}
    if stop_words is None:
        return {
            name: sql
            for name, sql in statements.items()
            if STOP_WORDS_PLACEHOLDER not in sql
        }
    quoted_words = ", ".join("'" + word.replace("'", "''") + "'" for word in stop_words)
    return {
        name: sql.replace(STOP_WORDS_PLACEHOLDER, f"[{quoted_words}]")
        for name, sql in statements.items()
    }
