"""Tests for boundary conditions and tie-breaking, with hand-computed expected rows."""

from datetime import UTC, date, datetime, timedelta

import pytest

from starledger.jobs import all_jobs
from tests.made_up_data import (
    START,
    make_catalog_entry,
    record,
    make_sighting,
    write_tables,
)
from tests.side_by_side import started_cases

JOBS = all_jobs()


def day(offset: int) -> date:
    return START.date() + timedelta(offset)


def curves(stars_by_id: dict[int, list]) -> list[dict]:
    """Build sightings from each repo's daily star counts. None marks a day with no poll."""
    return [
        make_sighting(100 * offset + id, id, offset, stars=stars)
        for id, curve in stars_by_id.items()
        for offset, stars in enumerate(curve)
        if stars is not None
    ]


# Maps each job name to (input tables, expected rows).
CASES = {
    "days_to_popularity": (
        {
            "repo_catalog": [
                make_catalog_entry(id, created_at=START) for id in range(1, 6)
            ],
            "repo_sightings": curves(
                {
                    1: [500, 501],
                    2: [9, 500],
                    3: [None, 9, 600],
                    4: [501, 9, 600],
                    5: [9, 9, 9],
                }
                | {6: [9, 600]}
            ),
        },
        [(1, 3, 1, pytest.approx(1 / 3)), (2, 2, 1, pytest.approx(2 / 3))],
    ),
    "star_spikes": (
        {
            "repo_sightings": curves(
                {
                    1: [0, 19, 38, 57, 157],
                    2: [0, 20, 40, 60, 160],
                    3: [0, 1, 2, 3, 102],
                    4: [0, 1, 2, 900],
                    5: [0, 1, 2, None, None, None, 7, 8, 900],
                    6: [0, 1, 2, None, None, None, None, 7, 8, 900],
                    7: [0, 1, 3, 6, 10, 110],
                }
            )
        },
        [
            (1, day(4), 157, 100, 19.0),
            (5, day(8), 900, 892, 1.0),
            (7, day(5), 110, 100, 2.5),
        ],
    ),
    "fastest_rising_repos": (
        {
            "repo_sightings": curves(
                {
                    1: [5, *[None] * 6, 9],
                    2: [6, 6, *[None] * 5, 10],
                    3: [1, *[None] * 7, 99],
                }
            )
        },
        [(day(7), 1, 1, 9, day(0), 4), (day(7), 2, 2, 10, day(0), 4)],
    ),
    "cohort_star_curves": (
        {
            "repo_catalog": [
                make_catalog_entry(1, created_at=START),
                make_catalog_entry(
                    2, created_at=datetime(2024, 1, 7, 23, 59, tzinfo=UTC)
                ),
                make_catalog_entry(3, created_at=datetime(2024, 1, 8, tzinfo=UTC)),
            ],
            "repo_sightings": curves(
                {
                    1: [500, *[None] * 29, 7, 8],
                    2: [*[None] * 5, 1, 501],
                    3: [*[None] * 7, 0, -1],
                }
            ),
        },
        [(day(0), 0, 2, 500.5, 1), (day(0), 30, 1, 7.0, 0), (day(7), 0, 1, 0.0, 0)],
    ),
    "trending_rank_moves": (
        {
            "repo_sightings": curves(
                {1: [501, None, 501, 500], 2: [501, None, 502, 502]}
            )
        },
        [
            (day(0), 1, 1, None, "entered"),
            (day(0), 2, 2, None, "entered"),
            (day(2), 1, 2, 1, "down"),
            (day(2), 2, 1, 2, "up"),
            (day(3), 1, None, 2, "left"),
            (day(3), 2, 1, 1, "same"),
        ],
    ),
    # The repos were created on 2023-12-20, so they first exceed the age limit on day 18.
    "trending_streaks": (
        {
            "repo_sightings": curves(
                {1: [600, None, 550, 500, *[None] * 13, 700, 800], 2: [601]}
            )
        },
        [
            (1, day(0), day(2), 2, 1, -50),
            (1, day(17), day(17), 1, 1, 0),
            (2, day(0), day(0), 1, 1, 0),
        ],
    ),
    "poll_coverage_gaps": (
        {"repo_sightings": curves({1: [1, 1, None, None, -1], 2: [None, None, 1]})},
        [(1, day(2), day(3), 2, 1)],
    ),
    "language_filter_losses": (
        {
            "repo_sightings": [
                make_sighting(1, 1, language=None),
                make_sighting(2, 1, day=5, language="", stars=7),
                *[make_sighting(3, 1, language="null", stars=None)] * 2,
                make_sighting(4, 2, language="Unknown", stars=8),
                make_sighting(5, 3, language=None),
                make_sighting(6, 3, language="unknown"),
            ]
        },
        [(1, "frozen", "", 7, None, 1), (2, "never_stored", None, None, 8, 1)],
    ),
    "language_migrations": (
        {
            "repo_sightings": [
                make_sighting(9, 1, day=0, language="Go"),
                make_sighting(1, 1, day=1, language=None),
                *[make_sighting(2, 1, day=2, language="go")] * 2,
                make_sighting(3, 1, day=2, language="Go"),
                make_sighting(4, 2, day=0, language="Go"),
                make_sighting(5, 2, day=1, language="go"),
            ]
        },
        [("Go", "go", 2, 2, 1), ("go", "Go", 1, 1, 1)],
    ),
    "repo_renames": (
        {
            "repo_sightings": [
                make_sighting(9, day=-1, name="a/x/y"),
                make_sighting(1, name="no-owner"),
                *[make_sighting(2, name="b/x/y")] * 2,
                make_sighting(3, name="b/x/Y"),
                make_sighting(4, name="a/x/y"),
            ]
        },
        [
            (2, 1, START, "a/x/y", "b/x/y", "transfer"),
            (3, 1, START, "b/x/y", "b/x/Y", "rename"),
            (4, 1, START, "b/x/Y", "a/x/y", "both"),
        ],
    ),
    "repo_version_history": (
        {
            "repo_sightings": [
                *[make_sighting(1, stars=None)] * 2,
                make_sighting(2, stars=5, language="Unknown"),
                make_sighting(3, day=-1, stars=None, url="elsewhere"),
                make_sighting(4, stars=5),
                make_sighting(5, stars=None),
            ]
        },
        [
            (1, 1, "acme/repo1", None, 40, "Go", 1, 4, START, 2),
            (1, 2, "acme/repo1", 5, 40, "Go", 4, 5, START, 1),
            (1, 3, "acme/repo1", None, 40, "Go", 5, None, START, 1),
        ],
    ),
    "owner_summaries": (
        {
            "stored_repos": [
                record(1, name="a/x", stars=None, language="go"),
                record(2, name="a/y/z", stars=-3, language="Zig"),
                record(3, name="a/", stars=-3, language="Unknown"),
                record(4, name="A/x", stars=None, language=None),
                record(5, name="a"),
            ]
        },
        [("A", 1, 0, 0, None, 4), ("a", 3, -6, 2, "Zig", 2)],
    ),
}


@pytest.fixture(scope="module")
def started(request, spark, tmp_path_factory):
    def prepare_case(name):
        data_dir = write_tables(tmp_path_factory.mktemp(name), **CASES[name][0])
        return lambda: JOBS[name](spark, data_dir).toArrow()

    with started_cases(request, prepare_case) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcome, name):
    assert sorted(tuple(row.values()) for row in outcome.to_pylist()) == CASES[name][1]
