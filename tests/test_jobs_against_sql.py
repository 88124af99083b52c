"""Compare jobs with exact results to their DuckDB queries, and run every job on empty tables."""

import json

import pyarrow as pa
import pytest

from starledger.jobs import all_jobs
from starledger.expected_sql import has_expected_sql, load_expected_sql
from tests.comparison import assert_same_table, run_sql
from tests.side_by_side import started_cases

JOBS = all_jobs()
EXACT_JOBS = [name for name, job in JOBS.items() if has_expected_sql(job)]
SESSION_FOR = {
    "sample_data": "spark",
    "awkward_data": "foreign_spark",
    "empty_data": "spark",
}


@pytest.fixture(scope="module")
def started(request):
    def prepare_case(name, data):
        session, data_dir = map(request.getfixturevalue, (SESSION_FOR[data], data))
        return lambda: JOBS[name](session, data_dir).toArrow()

    with started_cases(request, prepare_case) as futures:
        yield futures


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_job_matches_expected_sql(request, outcome, name, data):
    expected = run_sql(request.getfixturevalue(data), load_expected_sql(JOBS[name]))
    if name in ("publish_trending_repos", "publish_all_sightings"):
        outcome = normalize_json_payloads(outcome)
        expected = normalize_json_payloads(expected)
    assert_same_table(outcome, expected)
    assert expected.num_rows > 0


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty_data"])
def test_job_returns_no_rows_for_empty_input(outcome, name, data):
    assert outcome.num_rows == 0


def normalize_json_payloads(table: pa.Table) -> pa.Table:
    """Reserialize the payload column, since JSON writers can differ in whitespace and escaping."""
    payloads = [json.dumps(json.loads(text)) for text in table["payload"].to_pylist()]
    return table.set_column(table.schema.names.index("payload"), "payload", [payloads])
