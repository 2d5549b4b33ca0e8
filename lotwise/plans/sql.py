"""DuckDB statements that state what some queries return.

Each ``{name}.sql`` beside this module computes the same rows as the query of
that name, over views named after the tables. The test suite runs both and
compares them; the library itself never executes these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    """The statement for one query."""
    return (_HERE / f"{name}.sql").read_text()
