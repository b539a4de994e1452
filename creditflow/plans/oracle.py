"""Independent SQL (DuckDB dialect) stating the results of some jobs
independently of their Spark plans; the tests run both and compare. Each
``sql/<job>.sql`` file reads the input tables as views named after them."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_SQL_DIR.glob("*.sql"))}
