from datetime import UTC, date, datetime

from starledger.functions import times
from starledger.functions.records import is_recent
from starledger.operators.search import TRENDING
from starledger.schemas import RECORD_SCHEMA
from tests.made_up_data import make_df, record


def values(df, column) -> list:
    return df.select(column).toArrow().column(0).to_pylist()


def parse_texts(spark, texts, parser) -> dict:
    df = make_df(spark, [{"text": text} for text in texts], "text STRING")
    return dict(zip(texts, values(df, parser("text"))))


def test_written_date_ignores_time_and_offset(foreign_spark):
    expected = {
        "2023-12-10T23:30:00-08:00": date(2023, 12, 10),
        "2023-12-10 anything": date(2023, 12, 10),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2023-12-10x", "2023-12-10\n", "2024", "junk", "", None]
        ),
    }
    assert parse_texts(foreign_spark, expected, times.written_date) == expected


def test_instant_applies_offset_and_defaults_to_utc(foreign_spark):
    expected = {
        "2024-01-09T17:30:00": datetime(2024, 1, 9, 17, 30, tzinfo=UTC),
        "2024-01-09T17:30:00.25Z": datetime(2024, 1, 9, 17, 30, 0, 250_000, tzinfo=UTC),
        "2024-01-09T17:30:00+05:30": datetime(2024, 1, 9, 12, tzinfo=UTC),
        "2024-01-09T17:30:00-18:00": datetime(2024, 1, 10, 11, 30, tzinfo=UTC),
        "2024-01-09T17:30:00+18:01": None,
        "2024-01-09T17:30:00.1234567": None,
        "2024-01-09T17:30:00Z\n": None,
        "2024-01-09T24:00:00": None,
        "2024-01-09T17:30:60": None,
        "2024-01-09 17:30:00": None,
        "2024-02-30T17:30:00": None,
        "2024-01-09": None,
    }
    assert parse_texts(foreign_spark, expected, times.instant) == expected


def test_timestamps_truncate_in_utc_including_pre_epoch_and_dst_gaps(foreign_spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(2023, 3, 12, 2, 30, tzinfo=UTC),
        datetime(2024, 1, 1, tzinfo=UTC),
    ]
    df = make_df(foreign_spark, [{"at": ts} for ts in timestamps], "at TIMESTAMP")
    assert values(df, times.utc_date("at")) == [ts.date() for ts in timestamps]
    assert values(df, times.format_iso_timestamp("at")) == [
        ts.isoformat(timespec="seconds") for ts in timestamps
    ]
    assert values(df, times.utc_hour("at")) == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]


def test_thirty_day_cutoff_is_inclusive_for_report_and_exclusive_for_search(spark):
    created_at_by_age = {
        29: "2023-12-12",
        30: "2023-12-11T00:00:00Z",
        31: "2023-12-10",
        -22: "2024-02-01",
    }
    rows = [record(age, created_at=text) for age, text in created_at_by_age.items()]
    repos_df = make_df(
        spark,
        [*rows, record(0, created_at="junk"), record(1, created_at=None)],
        RECORD_SCHEMA,
    )
    as_of = date(2024, 1, 10)
    assert values(repos_df.filter(is_recent(as_of)), "id") == [29, 30, -22]
    assert values(repos_df.filter(TRENDING.matches_record(as_of)), "id") == [29, -22]


def test_trending_search_requires_more_than_500_stars(spark):
    repos_df = make_df(
        spark, [record(stars=stars) for stars in (None, 500, 501)], RECORD_SCHEMA
    )
    assert values(
        repos_df.filter(TRENDING.matches_record(date(2024, 1, 1))), "stars"
    ) == [501]
