"""Test the intermediate results and side outputs of the streaming jobs."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from starledger.defaults import FIRST_DAY
from starledger.operators.messages import parse_accepted_records
from starledger.operators.search import TRENDING
from starledger.plans.producer.publish import publish_sightings
from starledger.schemas import (
    MESSAGE_SCHEMA,
    PARTITIONED_ROW_SCHEMA,
    RECORD_SCHEMA,
    SIGHTING_SCHEMA,
)
from starledger.sources.keyed_table import ParquetKeyedTable, open_job_table
from starledger.sources.message_log import FileLog
from starledger.sources.tables import MESSAGES, stream_parquet
from starledger.streaming.deliveries import (
    UndeliveredSightings,
    union_sightings_and_messages,
    stream_unpublished_sightings,
)
from starledger.streaming.feeds import CleanFeed, Quarantine
from starledger.streaming.ingest import Ingest, ingest_partitions
from starledger.streaming.live_reports import LiveLanguageCounts, LiveTrendingList
from starledger.streaming.replay import QuarantiningIngest
from starledger.streaming.restart_drill import run_restart_drill
from starledger.streaming.routing import LatenessRouter, PayloadDeduplicator
from starledger.streaming.sessions import PollSessions
from tests.comparison import assert_same_table
from tests.made_up_data import (
    make_df,
    make_message,
    record,
    make_sighting,
    write_file,
    write_tables,
)


class FileStreamSource:
    """A directory-backed streaming source with one Parquet file per micro-batch."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def receive(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        write_file(self.folder / f"{file_index}.parquet", list(rows), self.schema)
        return self.stream()

    def stream(self):
        return stream_parquet(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "log", MESSAGE_SCHEMA)


@pytest.fixture
def polls(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "polls", SIGHTING_SCHEMA)


def column(df, name) -> list:
    return sorted(row[name] for row in df.collect())


def test_ingest_filters_before_upsert_and_counts_missing_ids(spark, tmp_path, log):
    log.receive(
        make_message(1, stars=10),
        make_message(2, None),
        make_message(3, None, language=None),
    )
    log.receive(make_message(4, stars=20, language=None))
    log.receive(make_message(5, None))
    ingest = Ingest(open_job_table(spark, tmp_path), str(tmp_path))
    assert [
        (row.seq, row.stars) for row in ingest.catch_up(log.stream()).collect()
    ] == [(1, 10)]
    assert ingest.counts() == {"accepted": 1, "dropped_without_id": 2}


def test_ingest_compaction_schedule_survives_restarts(spark, tmp_path, log):
    for seq, expected_versions in enumerate([1, 1, 2]):
        table = open_job_table(spark, tmp_path)
        ingest = Ingest(table, str(tmp_path), compact_every=2)
        assert column(ingest.catch_up(log.receive(make_message(seq))), "seq") == [seq]
        assert (
            spark.read.parquet(*table.read().inputFiles()).count() == expected_versions
        )


def test_ingest_supports_processing_time_trigger(spark, tmp_path, log):
    ingest = Ingest(open_job_table(spark, tmp_path), str(tmp_path))
    query = ingest.start(
        log.receive(make_message(1, stars=10)), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert column(ingest.result(), "stars") == [10]
        FileLog(spark, str(log.folder)).append(
            make_df(spark, [make_message(2, stars=5)], MESSAGE_SCHEMA)
        )
        query.processAllAvailable()
        assert column(ingest.result(), "stars") == [5]
    finally:
        query.stop()


def test_restart_drill_replays_one_batch_and_survives_real_restarts(
    spark, tmp_path, log, monkeypatch
):
    batches = []
    original_upsert = ParquetKeyedTable.upsert

    def spy_upsert(table, records):
        original_upsert(table, records)
        batches.append(column(records, "seq"))

    monkeypatch.setattr(ParquetKeyedTable, "upsert", spy_upsert)
    stored_df = make_df(spark, [record(9)], RECORD_SCHEMA)
    job_dir = str(tmp_path / "drill")
    stream_df = log.receive(*(make_message(seq, seq) for seq in range(3)))
    for _ in range(2):
        assert column(run_restart_drill(stream_df, stored_df, job_dir), "id") == [
            0,
            1,
            2,
            9,
        ]
        assert batches == [[0], [1], [1], [2]]
    result_df = run_restart_drill(log.receive(make_message(3, 3)), stored_df, job_dir)
    assert column(result_df, "id") == [0, 1, 2, 3, 9] and batches[4:] == [[3]]
    assert Ingest(open_job_table(spark, job_dir), job_dir).counts()["accepted"] == 4


def test_lagging_partition_does_not_overwrite_newer_records(spark, tmp_path):
    schema = StructType([*PARTITIONED_ROW_SCHEMA.fields[-3:], MESSAGE_SCHEMA["value"]])
    log = FileStreamSource(spark, tmp_path / "log", schema)

    def make_row(partition, offset, id, day, stars):
        return make_message(0, id, day, stars=stars) | {
            "log_partition": partition,
            "log_offset": offset,
        }

    rows = [
        make_row(1, 3, 1, 1, 999),
        make_row(1, 4, 2, 0, 20),
        make_row(1, 6, 3, 0, 30),
        make_row(1, 5, 3, 0, 1),
    ]
    ingest_partitions(log.receive(*rows), str(tmp_path))
    lagging_df = log.receive(
        make_row(0, 100, 1, 0, 1), make_row(0, 101, 2, 0, 1), make_row(0, 102, 4, 0, 40)
    )
    result_df = ingest_partitions(lagging_df, str(tmp_path))
    assert dict(result_df.select("id", "stars").collect()) == {
        1: 999,
        2: 20,
        3: 30,
        4: 40,
    }


def test_replay_recovers_repairable_messages_and_keeps_others_quarantined(
    spark, tmp_path, log
):
    # Intentionally malformed payloads.
    payloads = {
        1: b'[{"ID": "1", "Language": "Go", "stars": "007", "forks": "-1"}]',
        3: b'{"id": "2", "language": "Go", "stars": null, "STARS": 5, "forks": -1}',
        4: b'[{"id": 3, "language": "Go"}, {"id": 4, "language": "Go"}]',
        5: b'{"id": " 5", "language": "Go"}',
        6: b"\xff",
    }
    rows = [make_message(seq) | {"value": payload} for seq, payload in payloads.items()]
    ingest = QuarantiningIngest(open_job_table(spark, tmp_path), str(tmp_path))
    ingest.catch_up(log.receive(*rows, make_message(2, 1, stars=50)))
    ingest.replay()
    written_files = set(tmp_path.rglob("*.parquet"))
    ingest.replay()
    assert set(tmp_path.rglob("*.parquet")) == written_files
    recovered = (
        ingest.result().select("seq", "id", "stars", "forks", "in_table").collect()
    )
    assert sorted(map(tuple, recovered)) == [
        (1, 1, 7, None, False),
        (3, 2, None, -1, True),
    ]
    assert column(ingest.table.read(), "seq") == [2, 3]
    assert_same_table(
        ingest.quarantine.read(), make_df(spark, rows[2:], MESSAGE_SCHEMA)
    )


def test_republishing_export_clears_undelivered_sightings(spark, tmp_path):
    sightings = [
        make_sighting(1, 1),
        *[make_sighting(2, 2, stars=7)] * 2,
        make_sighting(3, 1, day=1),
    ]
    data_dir = write_tables(
        tmp_path / "data", repo_sightings=sightings, repo_messages=[make_message(3, 1)]
    )
    job_dir = str(tmp_path / "job")
    log = FileLog(spark, MESSAGES.path(data_dir))
    assert column(
        stream_unpublished_sightings(spark, data_dir, folder=job_dir), "seq"
    ) == [2, 3]
    (export_path,) = tmp_path.glob("job/to-republish/*")
    publish_sightings(spark.read.parquet(str(export_path)), log)
    republished = parse_accepted_records(log.read()).select("seq", "stars").collect()
    assert dict(republished) == {3: 600, 4: 7, 5: 600}
    assert stream_unpublished_sightings(spark, data_dir, folder=job_dir).isEmpty()


@pytest.mark.parametrize("format", ["json", "orc"])
def test_clean_feed_writes_configured_format(spark, tmp_path, log, format):
    feed = CleanFeed(spark, format=format, path=str(tmp_path / "out"))
    assert column(
        feed.catch_up(log.receive(make_message(1), make_message(2, language="null"))),
        "seq",
    ) == [1]
    assert list(tmp_path.glob(f"out/*.{format}"))


def test_clean_feed_prints_all_records_without_truncation(spark, log, capsys):
    messages_df = log.receive(*(make_message(id, id) for id in range(30)))
    CleanFeed(spark, format="console").start(messages_df).awaitTermination()
    header, *lines = capsys.readouterr().out.splitlines()
    assert header.split("\t") == ["seq", *RECORD_SCHEMA.names]
    assert lines == [
        "\t".join(map(str, [id, *record(id).values()])) for id in range(30)
    ]


def test_quarantine_splits_log_into_accepted_and_rejected(spark, awkward_data):
    quarantine = Quarantine(spark)
    messages_df = MESSAGES.read(spark, awkward_data)
    quarantine.catch_up(MESSAGES.stream(spark, awkward_data))
    assert_same_table(quarantine.accepted(), parse_accepted_records(messages_df))
    expected_rejected_df = messages_df.join(quarantine.accepted(), "seq", "anti")
    assert_same_table(
        quarantine.rejected().select(*MESSAGE_SCHEMA.names), expected_rejected_df
    )


def test_router_splits_log_into_late_and_on_time(spark, log):
    rows = [
        make_message(1, seconds=900),
        make_message(2, seconds=300),
        make_message(3, seconds=299.999999),
    ]
    router = LatenessRouter(spark)
    router.catch_up(log.receive(rows[0]))
    late_df = router.catch_up(log.receive(*rows[1:]))
    assert [(row.seq, row.late_seconds) for row in late_df.collect()] == [(3, 600)]
    assert_same_table(router.on_time(), make_df(spark, rows[:2], MESSAGE_SCHEMA))


def test_deduplicates_by_payload_bytes_and_day(spark, log):
    initial_rows = [make_message(1), make_message(2) | {"value": None}]
    new_rows = [make_message(5) | {"value": b""}, make_message(6, day=1)]
    deduplicator = PayloadDeduplicator(spark)
    deduplicator.catch_up(log.receive(*initial_rows))
    deduped_df = deduplicator.catch_up(
        log.receive(make_message(3), make_message(4) | {"value": None}, *new_rows)
    )
    assert_same_table(
        deduped_df, make_df(spark, initial_rows + new_rows, MESSAGE_SCHEMA)
    )


def test_report_drops_language_with_no_remaining_repos(spark, log):
    counts = LiveLanguageCounts(spark)
    assert column(counts.catch_up(log.receive(make_message(1))), "language") == ["Go"]
    report_df = counts.catch_up(
        log.receive(make_message(2, language="Rust", stars=None))
    )
    assert [tuple(row) for row in report_df.collect()] == [("Rust", 1, 0, 1)]


def test_trending_promotes_next_repo_when_top_repo_drops_out(spark, log):
    trending = LiveTrendingList(spark, FIRST_DAY)
    messages = [make_message(id, id, stars=1_000 - id) for id in range(11)]
    assert column(trending.catch_up(log.receive(*messages)), "id") == list(range(10))
    reranked_df = trending.catch_up(log.receive(make_message(20, 0, stars=500)))
    assert column(reranked_df, "id") == list(range(1, 11))


def test_trending_reranking_reflects_updates_outside_top_k(spark, log):
    trending = LiveTrendingList(spark, FIRST_DAY, search=replace(TRENDING, top_k=2))
    trending.catch_up(
        log.receive(*(make_message(id, id, stars=1_000 - id) for id in range(5)))
    )
    updates = [
        make_message(10, 2, stars=500),
        make_message(11, 4, stars=998),
        make_message(12, 1, stars=2_000),
    ]
    assert column(trending.catch_up(log.receive(*updates)), "stars") == [1_000, 2_000]
    reranked_df = trending.catch_up(log.receive(make_message(20, 0, stars=990)))
    assert dict(reranked_df.select("id", "place").collect()) == {1: 1, 4: 2}


def test_late_sighting_merges_two_sessions(spark, polls):
    sessions = PollSessions(spark)
    sightings = [
        make_sighting(1, seconds=-60),
        make_sighting(2, seconds=60),
        make_sighting(3, seconds=120.000001),
    ]
    assert column(sessions.catch_up(polls.receive(*sightings)), "sightings") == [
        1,
        1,
        1,
    ]
    assert column(sessions.catch_up(polls.receive(sightings[0])), "sightings") == [
        1,
        1,
        1,
    ]
    assert column(
        sessions.catch_up(polls.receive(make_sighting(4), sightings[1])), "sightings"
    ) == [1, 3]


def test_late_message_clears_undelivered_sightings_across_midnight(spark, polls, log):
    undelivered = UndeliveredSightings(spark)
    sightings = [
        make_sighting(1, seconds=-60.000001),
        make_sighting(2, seconds=-60),
        make_sighting(3, 2),
    ]
    undelivered_df = undelivered.catch_up(
        union_sightings_and_messages(polls.receive(*sightings), log.stream())
    )
    assert column(undelivered_df, "seq") == [1, 2, 3]
    union_df = union_sightings_and_messages(
        polls.receive(make_sighting(4, seconds=60)), log.receive(make_message(1))
    )
    assert column(undelivered.catch_up(union_df), "seq") == [1, 3]
