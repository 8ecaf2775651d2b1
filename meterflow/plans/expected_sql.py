"""DuckDB statements that state independently what a query returns.

Each ``sql/<query>.sql`` holds one query's statement over the input tables
(``sensor_messages``, ``series_catalog``, ...) registered as views. Most
build on ``sql/_prelude.sql``, common table expressions that decode records,
order arrivals and tag lateness; a statement that starts with ``,`` adds its
own expressions after the prelude's. They exist to test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

SQL_DIR = resources.files("meterflow.plans") / "sql"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _read(name).strip()
    prelude = _read("_prelude").strip()
    lines = [ln for ln in prelude.splitlines() if not ln.startswith("--")]
    head = "WITH " + "\n".join(lines)
    if body.startswith(","):
        return f"{head}\n{body}"
    return f"{head}\n{body}"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in SQL_DIR.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def all_sql() -> dict[str, str]:
    return {n: statement(n) for n in names()}
