"""Reference SQL: each analysis restated independently in plain SQL.

The statements run on any engine that reads the input tables as views named
after them (they are written for DuckDB); the test suite compares every job
with its statement.  ``loaded_facts.sql`` restates the load rules once and
every other file is the final query over those common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_PREAMBLE = "loaded_facts"


def names() -> list[str]:
    """Analyses that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _PREAMBLE)


def statement(name: str) -> str:
    """The complete reference statement of one analysis."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    preamble = (SQL_DIR / f"{_PREAMBLE}.sql").read_text()
    return f"{preamble}\n{body}"
