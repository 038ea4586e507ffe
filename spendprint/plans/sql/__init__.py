"""Reference DuckDB queries defining the jobs' expected output, written for clarity rather than scale.

Tests compare each job against the SQL file of the same name. A file can include another as a
subquery with a ``{{name}}`` placeholder; files under ``parts`` are used only as subqueries.
"""

import re
from importlib.resources import files


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def get_job_sql(name: str) -> str:
    """Return the named query over the standard tables, with placeholders expanded recursively."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{get_job_sql(match[1])})", template
    )
