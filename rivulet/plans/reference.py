"""Reference SQL for DuckDB, one file per query beside the jobs, used as an independent statement of results.

Each file in ``sql/`` is named for the query it states and reads the stored tables as views under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
