"""Reference SQL (DuckDB dialect) that states what each query returns.

Each ``<query>.sql`` file is one final SELECT over the CTE chain in
``common.sql``, written independently of the Spark plans (range joins,
``DISTINCT ON``, ``array_agg`` instead of bucketing and ``min_by``).  The
tests run it over the same Parquet tables and compare results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for ``name``: the CTE chain plus its SELECT."""
    chain = _strip_comments((_HERE / "common.sql").read_text())
    final = _strip_comments((_HERE / f"{name}.sql").read_text())
    return f"WITH {chain.strip()}\n{final.strip()}"
