"""Reference SQL definitions of job outputs, in the DuckDB dialect.

Each job whose output can be expressed exactly in SQL has a ``<job>.sql`` file next to it. The query
favours clarity over speed and shares no code with the job, so it serves as both documentation and
an independent check. Shared relations are defined next to the readers in ``sources``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "sources"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(
        path.stem
        for path in _PACKAGE_DIR.rglob("*.sql")
        if path.parent != _SHARED_SQL_DIR
    )


def load_job_sql(job_name: str) -> str:
    """Load a job's SQL, including shared relations. Input tables are referenced by name."""
    (path,) = _PACKAGE_DIR.rglob(f"{job_name}.sql")
    return with_shared_relations(path.read_text())


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relations that a statement depends on as CTEs."""
    shared_sql = {path.stem: path.read_text() for path in _SHARED_SQL_DIR.glob("*.sql")}
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_sql and name not in ctes:
                collect_dependencies(shared_sql[name])
                ctes[name] = shared_sql[name]

    collect_dependencies(statement)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if ctes else statement
