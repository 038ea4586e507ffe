"""DuckDB reference queries for some of the corpus reports, one SQL file per report."""

from importlib.resources import files


def get_report_sql(report: str) -> str:
    """Return the reference SQL for the function named ``report`` in :mod:`spendprint.llm.jobs`."""
    return (files(__package__) / f"{report}.sql").read_text()
