"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over the input tables registered as
views under their table names; the tests compare every such job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every file in ``sql/``."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
