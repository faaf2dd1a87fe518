"""DuckDB statements that state the exact result of the named queries.

Each ``sql/<query>.sql`` file is an independent formulation of one query
over the raw tables (registered as views under their table names), used to
check the Spark implementation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_statements() -> dict[str, str]:
    """Query name to SQL text, for every statement in the ``sql`` folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
