"""DuckDB statements that state what some queries return, used to test them.

Each ``sql/<query>.sql`` file is plain SQL over the input tables registered
as views under their own names (``movies_metadata``, ``ratings``,
``samples``, ...).  They are written independently of the Spark plans, from
the queries' definitions, so that a misreading is unlikely to be shared.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every statement shipped with the package."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
