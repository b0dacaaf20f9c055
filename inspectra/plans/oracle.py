"""SQL statements (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes the result of the job of that name from
the tables registered as views under their own names (``inspections``,
``listing_responses``, ``cuisine_vocab``, ``violation_catalog``).  The tests
compare every such job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load()
