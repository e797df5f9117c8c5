"""Reference DuckDB SQL queries for each job's output with default parameters.

The queries favour clarity over speed, and the tests validate the jobs against them. They read the
data directory's tables by name. A `${name}` placeholder includes another query or shared fragment.

SQL cannot read ZIP archives, so the queries in `unpacked` cover those jobs using extracted lines.
The queries in `exact` compute the ground truth for evaluating estimates, samples and models.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def expand_placeholders(sql: str) -> str:
    """Recursively expand every `${name}` placeholder in `sql`."""
    return re.sub(r"\$\{([\w/]+)\}", lambda match: load_job_sql(match[1]), sql).strip()


def load_job_sql(name: str) -> str:
    """Load a job's SQL with all placeholders expanded."""
    return expand_placeholders(
        _SQL_DIR.joinpath(*f"{name}.sql".split("/")).read_text(encoding="utf-8")
    )
