"""Reference SQL for the jobs, which the tests run in DuckDB to verify results independently.

A job's query is stored in ``<function name>.sql`` next to its module. It may reference the CTEs defined in
``plans/common.sql`` and in the ``common.sql`` of its own directory.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return self-contained SQL for the job with its default arguments, or None if it has no SQL equivalent."""
    job_dir = Path(inspect.getfile(job)).parent
    sql_path = job_dir / f"{job.__name__}.sql"
    if not sql_path.exists():
        return None
    query = sql_path.read_text("utf-8")
    for cte_path in (
        job_dir / "common.sql",
        Path(__file__).parent / "plans" / "common.sql",
    ):
        if cte_path.exists():
            query = f"{cte_path.read_text('utf-8')}SELECT * FROM (\n{query})\n"
    return query
