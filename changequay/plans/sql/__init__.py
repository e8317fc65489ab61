"""DuckDB reference queries over the input tables. Tests compare them with the output of each exact job.

``<job>.sql`` may use any relation defined in ``shared/<relation>.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(job_name: str) -> str:
    """Load a job's reference query as a self-contained SQL statement."""
    return with_shared_ctes((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` requires, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_ctes(query: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
            sql_file = _SQL_DIR / "shared" / f"{name}.sql"
            if name not in ctes and sql_file.is_file():
                body = sql_file.read_text(encoding="utf-8")
                collect_ctes(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    collect_ctes(sql)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql})" if ctes else sql
