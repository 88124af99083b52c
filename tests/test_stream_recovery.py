"""Test that streaming jobs match their reference SQL regardless of batch boundaries or restarts.

The input arrives in three batches, and the job is restarted for each. The second batch is replayed:
its checkpoint commit and one of its outputs are deleted to simulate a crash between two writes.
A final run has no new input.
"""

import os
import shutil
from pathlib import Path

import pytest

from starledger.jobs import all_jobs
from starledger.sources.tables import MESSAGES, SIGHTINGS
from tests.comparison import assert_matches_sql
from tests.made_up_data import (
    make_edge_case_tables,
    make_message,
    write_file,
    write_tables,
)
from tests.side_by_side import started_cases

JOBS = all_jobs()
SEQ_ORDERED_JOBS = {
    "stream_change_feed",
    "stream_drop_repeats",
    "stream_late_messages",
    "stream_star_milestones",
}
# The last table each job writes in a batch, for jobs that write multiple tables.
LOST_WRITES = {
    "log_to_language_reports": None,
    "quarantine_bad_messages": None,
    "stream_change_feed": "rows",
    "stream_clean_feed": None,
    "stream_drop_repeats": "seen",
    "stream_fill_language": None,
    "stream_hourly_activity": "figures",
    "stream_ingest_repos": None,
    "stream_language_counts": "report",
    "stream_late_messages": "messages",
    "stream_poll_sessions": "seen",
    "stream_rolling_active_repos": "figures",
    "stream_star_milestones": "highs",
    "stream_trending_repos": "list",
    "stream_unpublished_sightings": "undelivered",
}


def thirds(rows: list[dict]) -> list[list[dict]]:
    rows = sorted(rows, key=lambda row: row["seq"])
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def scrambled(rows: list[dict]) -> list[list[dict]]:
    """Split rows into out-of-order batches: the newest third, then two interleaved halves of the rest."""
    oldest, middle, newest = thirds(rows)
    return [newest, (oldest + middle)[::2], (oldest + middle)[1::2]]


def run_with_crash(spark, job_name: str, root: Path):
    tables = make_edge_case_tables()
    split_batches = thirds if job_name in SEQ_ORDERED_JOBS else scrambled
    batches_by_table = {
        MESSAGES: split_batches(tables.pop(MESSAGES.name)),
        SIGHTINGS: split_batches(tables.pop(SIGHTINGS.name))[::-1],
    }
    data_dir = write_tables(root / "data", **tables)
    job_dir = root / "job"
    for batch_id in range(3):
        for table, batches in batches_by_table.items():
            path = Path(table.path(data_dir)) / f"arrival-{batch_id}.parquet"
            write_file(path, batches[batch_id], table.schema)
        JOBS[job_name](spark, data_dir, folder=str(job_dir))
        if batch_id == 1:
            (job_dir / "progress/commits/1").unlink()
            for checksum in job_dir.glob("progress/commits/*1*.crc"):
                checksum.unlink()
            if LOST_WRITES[job_name]:
                (batch_dir,) = job_dir.glob(
                    f"{LOST_WRITES[job_name]}/batches=*-0000000001-*"
                )
                shutil.rmtree(batch_dir)
    return JOBS[job_name](spark, data_dir, folder=str(job_dir)).toArrow()


@pytest.fixture(scope="module")
def started(request, foreign_spark, tmp_path_factory):
    def prepare_case(name):
        root = tmp_path_factory.mktemp(name)
        return lambda: run_with_crash(foreign_spark, name, root)

    with started_cases(request, prepare_case) as futures:
        yield futures


@pytest.mark.parametrize("name", LOST_WRITES)
def test_result_matches_sql_after_batching_restarts_and_replay(
    outcome, awkward_data, name
):
    assert_matches_sql(outcome, JOBS[name], awkward_data)


@pytest.mark.parametrize("name", sorted(SEQ_ORDERED_JOBS))
def test_rejects_out_of_order_log(spark, tmp_path, name):
    data_dir = write_tables(tmp_path / "data", repo_messages=[make_message(5)])
    JOBS[name](spark, data_dir, folder=str(tmp_path / "job"))
    write_file(
        Path(MESSAGES.path(data_dir)) / "older.parquet",
        [make_message(4)],
        MESSAGES.schema,
    )
    with pytest.raises(Exception, match="not in seq order"):
        JOBS[name](spark, data_dir, folder=str(tmp_path / "job"))
