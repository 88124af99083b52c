"""Incrementally archive the raw log, partitioned by send date."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starledger.functions.times import utc_date
from starledger.jobs import job
from starledger.schemas import MESSAGE_SCHEMA
from starledger.sources import files
from starledger.sources.message_log import FileLog
from starledger.sources.outputs import append_files
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import MESSAGES, empty_table

ARCHIVED_MESSAGE_SCHEMA = StructType(
    [*MESSAGE_SCHEMA.fields, StructField("sent_date", DateType())]
)

_RUN_PATTERN = re.compile(r"through_(?P<seq>-?\d+)")


class LogArchive:
    """A plain Parquet table, partitioned by `sent_date`, that holds each message exactly once.

    Writes are append-only, so late-arriving messages do not require a partition rewrite. Each
    completed run records its high-water mark under `_runs`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def read(self) -> DataFrame:
        """Read all archived messages."""
        if not files.exists(self._spark, self._folder):
            return empty_table(self._spark, ARCHIVED_MESSAGE_SCHEMA)
        return self._spark.read.schema(ARCHIVED_MESSAGE_SCHEMA).parquet(self._folder)

    def archived_through(self) -> int | None:
        """Return the committed `seq` high-water mark, or None if no run has completed."""
        runs = files.list_committed_folders(
            self._spark, f"{self._folder}/_runs", _RUN_PATTERN
        )
        return max((int(run["seq"]) for run in runs), default=None)

    def add(self, messages: DataFrame, through_seq: int) -> None:
        """Archive messages up to and including `through_seq`, skipping those already archived."""
        committed_seq = self.archived_through()
        if committed_seq is not None and committed_seq >= through_seq:
            return
        in_seq_range = F.col("seq") <= through_seq
        if committed_seq is not None:
            in_seq_range &= F.col("seq") > committed_seq
        # Find rows left by a crashed run. Normally file statistics show that there are none.
        archived_seqs = self.read().filter(in_seq_range).select("seq")
        new_messages = messages.filter(in_seq_range)
        if not archived_seqs.isEmpty():
            new_messages = new_messages.join(archived_seqs, "seq", "anti")
        batch = new_messages.select(
            *MESSAGE_SCHEMA.names, utc_date("sent_at").alias("sent_date")
        )
        append_files(batch, self._folder, partition_by=["sent_date"])
        files.write_success_marker(
            self._spark, f"{self._folder}/_runs/through_{through_seq}"
        )

    def catch_up(self, messages: DataFrame, runs: int = 1) -> None:
        """Archive through the end of the log in `runs` separately committed batches."""
        min_seq, max_seq = messages.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is not None:
            for run in range(1, runs + 1):
                self.add(messages, min_seq + (max_seq - min_seq) * run // runs)

    def daily_totals(self) -> DataFrame:
        """Return message counts, total payload size and the `seq` range for each day."""
        return (
            self.read()
            .groupBy("sent_date")
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.col("value").isNull()).alias("null_payloads"),
                F.zeroifnull(F.sum(F.octet_length("value"))).alias("payload_bytes"),
                F.min("seq").alias("min_seq"),
                F.max("seq").alias("max_seq"),
            )
        )


@job
def archive_log_by_day(
    spark: SparkSession, data_dir: str, *, runs: int = 2, folder: str | None = None
) -> DataFrame:
    """Archive the raw log by send date in several runs and return daily totals.

    A final run picks up any messages that arrived in the meantime and is otherwise a no-op.
    """
    archive = LogArchive(spark, folder or new_scratch_path(spark, "archive"))
    log = FileLog(spark, MESSAGES.path(data_dir))
    archive.catch_up(log.read(), runs)
    archive.catch_up(log.read())
    return archive.daily_totals()
