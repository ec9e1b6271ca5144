"""Jobs over a dataset folder: each takes (spark, folder) and returns a DataFrame.

Some jobs come with a reference statement in ``plans/sql/``: plain SQL over the
raw tables, registered as views under their table names, stating what the job
returns. The tests run those statements in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference statement ``plans/sql/<name>.sql``."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def over_curated_panel(name: str) -> str:
    """A reference statement over ``panel``, the curated panel's reference statement."""
    body = "\n".join(
        line for line in reference_sql(name).splitlines() if not line.lstrip().startswith("--")
    ).lstrip()
    head = f"WITH panel AS (\n{reference_sql('curated_panel')}\n)"
    if body[:4].upper() == "WITH":
        return f"{head},\n{body[4:].lstrip()}"
    return f"{head}\n{body}"
