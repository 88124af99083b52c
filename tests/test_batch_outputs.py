"""Tests for batch job outputs: contents, ordering and idempotency."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starledger.defaults import FIRST_DAY, STORED_DAY
from starledger.operators.latest import latest_per_key
from starledger.operators.messages import parse_accepted_records, decode
from starledger.operators.search import Search
from starledger.plans.audits.table import find_violations
from starledger.plans.producer import publish
from starledger.plans.reports import languages
from starledger.plans.reports.backfill import backfill_language_reports
from starledger.plans.reports.repos import export_repos_by_stars
from starledger.plans.upkeep import table as upkeep
from starledger.plans.upkeep.archive import LogArchive
from starledger.plans.upkeep.log import compact, union_record_feeds
from starledger.plans.upkeep.purge import purge_deleted_repos
from starledger.schemas import CATALOG_ENTRY_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA
from starledger.sources.keyed_table import open_job_table
from starledger.sources.message_log import FileLog
from starledger.sources.tables import MESSAGES, SIGHTINGS, STORED_REPOS
from tests.comparison import assert_matches_sql, assert_same_table
from tests.made_up_data import (
    make_catalog_entry,
    make_df,
    make_message,
    record,
    write_file,
    write_tables,
)


def list_data_files(folder) -> set:
    return set(folder.rglob("*.parquet"))


def test_publish_appends_after_existing_messages(spark, tmp_path):
    entries = [make_catalog_entry(id, stargazers_count=600 + id) for id in range(3)]
    catalog = make_df(spark, entries, CATALOG_ENTRY_SCHEMA)
    log = FileLog(spark, str(tmp_path / "log"))
    publish.publish_search(catalog, log, FIRST_DAY)
    initial_files = list_data_files(tmp_path)
    publish.publish_search(catalog, log, FIRST_DAY, Search(top_k=2))
    assert initial_files < list_data_files(tmp_path)
    assert [row.id for row in decode(log.read()).orderBy("seq").collect()] == [
        2,
        1,
        0,
        2,
        1,
    ]


def test_daily_lists_are_published_in_date_and_rank_order(
    spark, tmp_path, awkward_data
):
    log = FileLog(spark, str(tmp_path / "log"), publish.LISTED_MESSAGE_SCHEMA)
    publish.publish_daily_lists(SIGHTINGS.read(spark, awkward_data), log)
    seqs = [row.seq for row in log.read().orderBy("poll_date", "place").collect()]
    assert seqs == sorted(set(seqs))


def test_daily_trending_matches_sql_above_broadcast_threshold(
    foreign_spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(publish, "MAX_BROADCAST_LIST_BYTES", 0)
    job = publish.publish_daily_trending
    assert_matches_sql(job(foreign_spark, awkward_data), job, awkward_data)


def test_language_reports_are_ordered_by_report_and_rank(spark, awkward_data):
    combined = languages.batch_language_reports(spark, awkward_data).collect()
    top = languages.top_languages(spark, awkward_data).collect()
    recent = languages.recent_language_trends(spark, awkward_data).collect()
    assert [(row.language, row.repo_count) for row in combined] == [
        *map(tuple, top + recent)
    ]
    assert [row.place for row in combined] == [
        *range(1, 11),
        *range(1, len(recent) + 1),
    ]


def test_export_is_sorted_by_rank_across_files(spark, tmp_path, sample_data):
    row_count = export_repos_by_stars(
        spark, sample_data, folder=str(tmp_path / "out")
    ).count()
    paths = sorted(list_data_files(tmp_path))
    ranks = [
        rank for path in paths for rank in pq.read_table(path)["place"].to_pylist()
    ]
    assert len(paths) > 1
    assert ranks == list(range(1, row_count + 1))


def test_backfill_overwrites_only_requested_partitions(spark, tmp_path, awkward_data):
    settings = {"folder": str(tmp_path), "table_name": "backfilled"}
    columns = backfill_language_reports(spark, awkward_data, **settings).columns
    initial_files = list_data_files(tmp_path)
    day = date(2024, 1, 9)
    backfill_language_reports(
        spark, awkward_data, first_day=day, last_day=day, **settings
    )
    assert {path.parent.name for path in initial_files ^ list_data_files(tmp_path)} == {
        f"report_date={day}"
    }
    stored_df = spark.newSession().table("backfilled").select(*columns)
    assert_matches_sql(stored_df, backfill_language_reports, awkward_data)


@pytest.mark.parametrize("job", [publish.publish_daily_trending, union_record_feeds])
def test_retry_does_not_append_duplicates(spark, tmp_path, awkward_data, job):
    job(spark, awkward_data, folder=str(tmp_path / "out"))
    assert_matches_sql(
        job(spark, awkward_data, folder=str(tmp_path / "out")), job, awkward_data
    )


@pytest.mark.parametrize(
    "job",
    [
        upkeep.merge_sightings_into_table,
        upkeep.merge_freshest_wins,
        upkeep.sync_table_from_catalog,
    ],
)
def test_merge_does_not_rewrite_table_and_rerun_adds_no_files(
    spark, tmp_path, awkward_data, job
):
    job(spark, awkward_data, folder=str(tmp_path))
    (generation_dir,) = tmp_path.glob("table/generation-*")
    initial_files = list_data_files(generation_dir)
    job(spark, awkward_data, folder=str(tmp_path))
    assert list_data_files(tmp_path / "table") == initial_files


def test_purge_preserves_other_messages_and_is_idempotent(spark, tmp_path):
    retained = [
        make_message(1, 1),
        make_message(2, None),
        make_message(3) | {"value": b"\xff"},
    ]
    tables = {"repo_messages": [*retained, make_message(4, 2, language=None)]}
    data_dir = write_tables(
        tmp_path / "data", repo_catalog=[make_catalog_entry(1)], **tables
    )
    purge_deleted_repos(spark, data_dir, folder=str(tmp_path / "out"))
    initial_files = list_data_files(tmp_path)
    rerun_rows = purge_deleted_repos(
        spark, data_dir, folder=str(tmp_path / "out")
    ).collect()
    assert set(map(tuple, rerun_rows)) == {("log", 1, 1, 1), ("log", None, 2, 2)}
    assert list_data_files(tmp_path) == initial_files
    (log_dir,) = tmp_path.glob("out/log/*")
    assert_same_table(
        spark.read.parquet(str(log_dir)), make_df(spark, retained, MESSAGE_SCHEMA)
    )


def test_merge_sightings_is_idempotent(spark, tmp_path, awkward_data):
    first_df, second_df = (
        upkeep.merge_sightings_into_table(spark, awkward_data, folder=str(tmp_path))
        for _ in range(2)
    )
    assert {row.action for row in second_df.collect()} == {"kept", "unchanged"}
    table_df = open_job_table(spark, tmp_path).create().read()
    assert_same_table(table_df.drop("seq"), first_df.drop("action"))


def test_upsert_by_updated_at_handles_out_of_order_and_replayed_batches(
    spark, tmp_path, awkward_data
):
    table = open_job_table(spark, tmp_path).create(
        STORED_REPOS.read(spark, awkward_data)
    )
    messages = MESSAGES.read(spark, awkward_data)
    is_newer = F.col("seq") > 500_000
    for batch_df in (
        messages.filter(is_newer),
        messages.filter(~is_newer),
        messages.filter(is_newer),
    ):
        upkeep.upsert_by_updated_at(table, batch_df)
    assert_matches_sql(table.read(), upkeep.merge_freshest_wins, awkward_data)


def test_sync_applies_changes_and_is_idempotent(spark, tmp_path):
    table = open_job_table(spark, tmp_path).create(
        make_df(spark, [*map(record, range(4))], RECORD_SCHEMA)
    )
    entries = [
        make_catalog_entry(0),
        make_catalog_entry(1, stargazers_count=7),
        make_catalog_entry(2, stargazers_count=7, language=None),
        make_catalog_entry(4),
    ]
    catalog = make_df(spark, entries, CATALOG_ENTRY_SCHEMA)
    changes = upkeep.sync_from_catalog(
        table, catalog, str(tmp_path / "first")
    ).collect()
    assert {row.id: row.action for row in changes} == {
        1: "update",
        3: "delete",
        4: "insert",
    }
    expected = make_df(
        spark, [record(0), record(1, stars=7), record(2), record(4)], RECORD_SCHEMA
    )
    assert_same_table(table.read().drop("seq"), expected)
    assert upkeep.sync_from_catalog(table, catalog, str(tmp_path / "second")).isEmpty()


def test_log_compaction_preserves_latest_records_and_is_idempotent(spark, awkward_data):
    messages = MESSAGES.read(spark, awkward_data)
    compacted = compact(messages)
    assert compacted.exceptAll(messages).isEmpty()
    assert_same_table(compact(compacted), compacted)
    assert_same_table(
        *(latest_per_key(parse_accepted_records(log)) for log in (compacted, messages))
    )


def test_archive_partitions_late_messages_by_sent_date(spark, tmp_path):
    messages = make_df(
        spark,
        [make_message(-1), make_message(2, day=1), make_message(3)],
        MESSAGE_SCHEMA,
    )
    archive = LogArchive(spark, str(tmp_path))
    archive.add(messages, through_seq=-1)
    archive.add(messages, through_seq=3)
    archived_files = list_data_files(tmp_path)
    archive.add(messages, through_seq=3)
    assert list_data_files(tmp_path) == archived_files
    assert sorted(
        pq.read_table(tmp_path / "sent_date=2024-01-01")["seq"].to_pylist()
    ) == [-1, 3]
    assert_same_table(archive.read().drop("sent_date"), messages)


def test_archive_recovers_from_partial_commit(spark, tmp_path):
    rows = [make_message(1), make_message(2), make_message(3, day=1)]
    path_template = "sent_date=2024-01-01/part-{}.parquet"
    write_file(tmp_path / path_template.format("committed"), rows[:1], MESSAGE_SCHEMA)
    write_file(
        tmp_path / "_temporary/0/task_1" / path_template.format("staged"),
        rows[1:2],
        MESSAGE_SCHEMA,
    )
    archive = LogArchive(spark, str(tmp_path))
    messages = make_df(spark, rows, MESSAGE_SCHEMA)
    archive.catch_up(messages)
    assert_same_table(archive.read().drop("sent_date"), messages)


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark):
    repos = (
        make_df(spark, [record()], RECORD_SCHEMA)
        .drop("url")
        .withColumn("stars", F.lit("many"))
    )
    with pytest.raises(
        ValueError, match="stars should be bigint but is string; url .* absent"
    ):
        find_violations(repos, STORED_DAY)
