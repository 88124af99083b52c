import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starledger.operators.messages import encode
from starledger.schemas import KEYED_ROW_SCHEMA, RECORD_SCHEMA
from starledger.sources.daily_table import DailyTable
from starledger.sources.files import unique_suffix
from starledger.sources.journal import Journal
from starledger.sources.keyed_table import ParquetKeyedTable, open_job_table
from starledger.sources.message_log import from_kafka_rows, to_kafka_rows
from starledger.sources.scratch import materialize, scratch_scope, get_scratch_root
from tests.made_up_data import START, make_df, record


def make_upsert_rows(spark, *rows):
    """Build a DataFrame of records from (id, seq, stars) tuples."""
    return make_df(
        spark,
        [record(id, seq=seq, stars=stars) for id, seq, stars in rows],
        KEYED_ROW_SCHEMA,
    )


def stars(df) -> list[tuple]:
    return sorted((row.id, row.stars) for row in df.collect())


def inject_failure(df, column):
    """Return `df` with `column` set to raise an error when evaluated for any id >= 2."""
    failing_expr = F.when(F.col("id") < 2, F.col(column)).otherwise(
        F.raise_error("lost")
    )
    return df.withColumn(column, failing_expr)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


class TestKeyedTable:
    def test_upsert_keeps_highest_seq_regardless_of_order_or_replay(
        self, spark, tmp_path
    ):
        initial_df = make_df(
            spark, [record(1, stars=1), record(2, stars=2)], RECORD_SCHEMA
        )
        table = open_job_table(spark, tmp_path).create(initial_df)
        newer_df = make_upsert_rows(spark, (1, 9, None), (1, 8, 80), (3, -4, 30))
        older_df = make_upsert_rows(spark, (1, 5, 50))
        for batch_df in (newer_df, older_df, newer_df):
            table.upsert(batch_df)
            assert stars(table.read()) == [(1, None), (2, 2), (3, 30)]
        assert stars(spark.sql(f"SELECT * FROM {table.name}")) == stars(table.read())

    def test_create_preserves_existing_rows_even_without_catalog_entry(
        self, spark, tmp_path
    ):
        location = str(tmp_path / "it's a table")
        table = ParquetKeyedTable(
            spark, f"n{unique_suffix()}.repos", location, buckets=3
        )
        table.create().upsert(make_upsert_rows(spark, (1, 1, 10), (2, 1, 10)))
        table.create(make_df(spark, [record(7)], RECORD_SCHEMA)).compact()
        reopened = ParquetKeyedTable(
            spark, f"n{unique_suffix()}.repos", location, buckets=5
        )
        reopened.create(make_df(spark, [record(7)], RECORD_SCHEMA)).upsert(
            make_upsert_rows(spark, (2, 2, 20))
        )
        assert stars(reopened.read()) == [(1, 10), (2, 20)]

    def test_compaction_removes_old_versions_and_keeps_previous_snapshot_readable(
        self, spark, tmp_path
    ):
        table = open_job_table(spark, tmp_path).create()
        for seq in range(3):
            snapshot_df = table.read()
            table.upsert(make_upsert_rows(spark, (1, seq, seq)))
            table.compact()
        versions_df = spark.read.parquet(*table.read().inputFiles())
        assert stars(snapshot_df) == [(1, 1)]
        assert stars(table.read()) == stars(versions_df) == [(1, 2)]
        assert len(list(tmp_path.glob("table/generation-*"))) == 2

    def test_compaction_increases_bucket_count_as_table_grows(
        self, spark, tmp_path, monkeypatch
    ):
        table = open_job_table(spark, tmp_path).create(
            make_upsert_rows(spark, (1, 1, 10), (2, 1, 20))
        )
        monkeypatch.setattr("starledger.sources.keyed_table.BUCKET_BYTES", 200)
        table.compact()
        table.upsert(make_upsert_rows(spark, (2, 2, 21)))
        generation_dirs = sorted(tmp_path.glob("table/generation-*"))
        buckets_before, buckets_after = (
            int(path.name.split("-")[3]) for path in generation_dirs
        )
        assert buckets_before < buckets_after
        assert stars(table.read()) == [(1, 10), (2, 21)]

    def test_large_initial_load_increases_bucket_count(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("starledger.sources.keyed_table.BUCKET_BYTES", 200)
        open_job_table(spark, tmp_path).create(
            materialize(make_upsert_rows(spark, (1, 1, 10)), "initial")
        )
        (generation_dir,) = tmp_path.glob("table/generation-*")
        assert int(generation_dir.name.split("-")[3]) > 8

    def test_revisions_override_existing_rows_but_not_newer_messages(
        self, spark, tmp_path
    ):
        existing_df = make_upsert_rows(spark, (1, 5, 10), (2, 5, 20), (3, None, 30))
        table = open_job_table(spark, tmp_path).create(existing_df)
        for count in (11, 12):
            changes_df = make_upsert_rows(
                spark, (1, 2, count), (2, 5, 0), (3, None, count), (4, None, count)
            )
            table.revise(changes_df.withColumn("deletes", F.col("id") == 2))
            table.upsert(existing_df)
            assert stars(table.read()) == [(1, count), (3, count), (4, count)]
        table.upsert(make_upsert_rows(spark, (1, 6, 60), (2, 6, 60)))
        table.compact()
        assert stars(table.read()) == [(1, 60), (2, 60), (3, 12), (4, 12)]

    def test_compaction_retains_generations_from_previous_runs(self, spark, tmp_path):
        open_job_table(spark, tmp_path).create().upsert(
            make_upsert_rows(spark, (1, 1, 10))
        )
        (original_dir,) = (tmp_path / "table").iterdir()
        reopened = open_job_table(spark, tmp_path).create()
        reopened.compact()
        reopened.compact()
        assert original_dir.exists()

    def test_interrupted_write_leaves_table_readable(self, spark, tmp_path):
        table = open_job_table(spark, tmp_path).create(
            make_upsert_rows(spark, (1, 1, 10), (2, 1, 20))
        )
        for write in (table.upsert, table.replace):
            with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
                write(
                    inject_failure(
                        make_upsert_rows(spark, (1, 2, 11), (2, 2, 21)), "stars"
                    )
                )
        # Simulate a killed process: leave a staged file and a generation with no _SUCCESS marker.
        (generation_dir,) = (
            marker.parent for marker in tmp_path.glob("table/*/_SUCCESS")
        )
        (generation_dir / "_temporary").mkdir(exist_ok=True)
        (generation_dir / "_temporary" / "part-00000.parquet").write_bytes(
            b"half a file"
        )
        uncommitted_dir = generation_dir.with_name(
            "generation-00000009-buckets-8-stopped"
        )
        shutil.copytree(generation_dir / "_temporary", uncommitted_dir)
        for reader in (table, open_job_table(spark, tmp_path).create()):
            assert stars(reader.read()) == [(1, 10), (2, 20)]

    def test_rejects_table_name_registered_at_another_location(self, spark, tmp_path):
        name = open_job_table(spark, tmp_path / "first").create().name
        with pytest.raises(ValueError, match="already exists"):
            ParquetKeyedTable(spark, name, str(tmp_path / "second")).create()

    def test_rejects_invalid_table_name(self, spark, tmp_path):
        with pytest.raises(ValueError, match="namespace.table"):
            ParquetKeyedTable(spark, "repos; --", str(tmp_path))


class TestJournal:
    def test_batch_replay_is_idempotent_and_reads_prior_state(self, spark, tmp_path):
        journal = Journal(spark, str(tmp_path), "id BIGINT")
        journal.append(0, spark.range(2))
        journal.append(1, spark.range(2, 3))
        assert ids(journal.append(1, spark.range(90, 99))) == [2]
        assert ids(journal.read()) == [0, 1, 2]
        assert ids(journal.read(before=1)) == [0, 1]
        assert ids(journal.read(before=0)) == []

    def test_failed_write_is_not_committed(self, spark, tmp_path):
        journal = Journal(spark, str(tmp_path), "id BIGINT")
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            journal.append(0, inject_failure(spark.range(4), "id"))
        assert not journal.has_batches()
        assert ids(journal.append(0, spark.range(1))) == ids(journal.read()) == [0]

    def test_replace_retains_only_batches_needed_for_replay(self, spark, tmp_path):
        journal = Journal(spark, str(tmp_path), "id BIGINT")
        for batch_id in range(4):
            journal.replace(batch_id, spark.range(batch_id, batch_id + 1))
        assert (ids(journal.read()), ids(journal.read(before=3))) == ([3], [2])
        assert len(list(tmp_path.iterdir())) == 2

    def test_old_batches_are_compacted_in_tiers(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr("starledger.sources.journal.MERGE_FAN_IN", 3)
        journal = Journal(spark, str(tmp_path), "id BIGINT", fold=lambda df: df)
        for batch_id in range(14):
            journal.append(
                batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
            )
            assert ids(journal.read(before=batch_id)) == list(range(batch_id))
        assert len(journal.read().inputFiles()) == len(list(tmp_path.iterdir())) == 4


class TestDailyTable:
    def test_rerun_overwrites_and_clears_only_partitions_in_date_range(
        self, spark, tmp_path
    ):
        days = [date(2024, 1, day) for day in (1, 2, 3)]
        df = make_df(
            spark, [{"day": day, "id": day.day} for day in days], "day DATE, id BIGINT"
        )
        table = DailyTable(spark, str(tmp_path), df.schema, "day")
        assert ids(table.read()) == []
        table.replace_days(df, days[0], days[2])
        assert ids(table.register("three_days")) == [1, 2, 3]
        table.replace_days(
            make_df(spark, [{"day": days[1], "id": 20}], df.schema), *days[1:]
        )
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            table.replace_days(inject_failure(df, "id"), days[0], days[2])
        assert ids(table.read()) == ids(table.register("three_days")) == [1, 20]


class TestScratch:
    def test_tables_use_scratch_root_and_scoped_tables_are_cleaned_up(self, spark):
        unscoped_df = materialize(spark.range(3), "kept")
        with scratch_scope(spark):
            scoped_df = materialize(spark.range(3), "scoped")
            assert all(
                get_scratch_root(spark) in path
                for path in scoped_df.inputFiles() + unscoped_df.inputFiles()
            )
        assert ids(unscoped_df) == [0, 1, 2]
        with pytest.raises(Exception, match="FILE_NOT_EXIST"):
            scoped_df.collect()

    def test_cluster_requires_shared_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
        conf = {"spark.checkpoint.dir": "hdfs:/shared/"}
        assert (
            get_scratch_root(SimpleNamespace(conf=conf, sparkContext=context))
            == "hdfs:/shared"
        )


class TestKafkaRows:
    def test_offsets_map_to_seq_only_for_single_partition_topics(self, spark):
        rows = [
            {"partition": p, "offset": o, "timestamp": START}
            for o in (0, 1)
            for p in (0, 9)
        ]
        schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
        kafka_df = make_df(spark, rows, schema)
        assert [
            row.seq
            for row in from_kafka_rows(kafka_df.filter("partition = 0")).collect()
        ] == [0, 1]
        with pytest.raises(Exception, match="several partitions"):
            from_kafka_rows(kafka_df).collect()

    def test_messages_are_keyed_by_repo_id_and_ordered_by_seq(self, spark):
        messages_df = encode(
            make_upsert_rows(spark, (7, 3, 30), (7, 1, 10), (7, 2, 20))
        )
        expected = [("7", row.value) for row in messages_df.orderBy("seq").collect()]
        assert [tuple(row) for row in to_kafka_rows(messages_df).collect()] == expected
