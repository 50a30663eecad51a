"""Reference SQL for DuckDB that states what each query returns.

The texts are written apart from the Spark code, from the same table semantics, and serve as
tests: run over the input tables registered as views under their names, each must return the
same rows as the Spark query. A query's text sits beside its code as ``<name>.sql`` and reads
the named steps of ``plans/history.sql``, which is prepended; a text that starts with a comma
adds steps of its own.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_FOLDERS = ("sources", "operators", "plans", "store", "jobs", "streaming")
_BASE = _PACKAGE / "plans" / "history.sql"


def _files() -> dict[str, Path]:
    found = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            if path != _BASE:
                found[path.stem] = path
    return found


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_files())


def history_sql() -> str:
    """The named steps up to the history, to be followed by more steps or a selection."""
    return _BASE.read_text().strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    body = _files()[name].read_text().strip()
    base = history_sql()
    return f"{base}\n{body}" if body.startswith(",") else f"{base}\nSELECT * FROM ({body})"
