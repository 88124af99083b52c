"""DuckDB reference queries for validating jobs with exact results on small datasets.

Each query is stored next to its job as `<job name>.sql` and can use the CTEs defined in
`shared_relations.sql`.
"""

from importlib import resources
from importlib.resources.abc import Traversable

from starledger.jobs import Job


def has_expected_sql(job: Job) -> bool:
    """Return whether the job has a reference query. Approximate and model-based jobs do not."""
    return _get_sql_file(job).is_file()


def load_expected_sql(job: Job) -> str:
    """Load the job's reference query, which reads from views named after the input tables."""
    return with_shared_ctes(_get_sql_file(job).read_text("utf-8"))


def with_shared_ctes(query: str) -> str:
    """Wrap `query` in a complete statement that defines the shared CTEs."""
    shared_ctes = (
        resources.files("starledger")
        .joinpath("shared_relations.sql")
        .read_text("utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def _get_sql_file(job: Job) -> Traversable:
    return resources.files(job.__module__.rpartition(".")[0]).joinpath(
        f"{job.__name__}.sql"
    )
