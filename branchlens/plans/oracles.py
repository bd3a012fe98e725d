"""Check SQL of the reports, for checking them against an independent engine.

Each ``sql/<report>.sql`` file states, in DuckDB SQL over the raw tables
(registered as views under their table names), what one report returns with
no selection. Shared cleaning steps are written once in ``sql/_prepared.sql``
and put in front of every statement as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _prepared() -> str:
    return (SQL_DIR / "_prepared.sql").read_text()


def _body(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    # ``{{other}}`` stands for the result of report ``other`` as a subquery.
    for other in sorted(p.stem for p in SQL_DIR.glob("*.sql")):
        marker = "{{" + other + "}}"
        if marker in body:
            inner = _body(other)
            sub = f"(WITH {inner[1:]})" if inner.startswith(",") else f"({inner})"
            body = body.replace(marker, sub)
    return body


def report_sql(name: str) -> str:
    """The full statement of report ``name``."""
    return f"WITH {_prepared().strip()}\n{_body(name)}"


def all_report_sql() -> dict[str, str]:
    """Statements of every report with a check SQL file."""
    return {p.stem: report_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
