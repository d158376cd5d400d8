"""Reference SQL of the queries that can be stated in SQL over the input tables
(DuckDB dialect, tables registered as views under their names). Tests run each
statement beside the Spark job and compare the rows."""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8")
