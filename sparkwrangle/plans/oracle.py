"""Reference SQL (DuckDB dialect) stating what the report and load jobs return.

Each ``sql/<job>.sql`` file is the statement for one job; it may use the
shared CTEs in ``sql/_base.sql`` (joined, cleaned_flagged, featured,
staged_employee_feed, staged_project_feed, loaded_assignments, and the
employee load walked batch by batch: walk, accepted_batches, loaded_employees).
Files that add CTEs of their own start with a comma. Tables are referenced by
their plain names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The full statement for job ``name``."""
    base = (SQL_DIR / "_base.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    base_lines = [ln for ln in base.splitlines() if not ln.lstrip().startswith("--")]
    return "WITH RECURSIVE " + "\n".join(base_lines) + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Every job with reference SQL, by job name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
