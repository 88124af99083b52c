"""Streaming ingestion: decode the log, drop invalid records, and upsert the rest by id."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starledger.jobs import job
from starledger.operators.messages import parse_clean_records
from starledger.schemas import PARTITIONED_ROW_SCHEMA
from starledger.sources.keyed_table import KeyedTable, open_job_table
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import MESSAGES
from starledger.streaming.base import MicroBatchJob

COMPACTION_INTERVAL = 64

logger = logging.getLogger(__name__)


class Ingest(MicroBatchJob):
    """Upserts a stream of messages into a keyed table, creating the table if it does not exist.

    The language filter runs before the upsert, so a repository that loses its language keeps its
    previous row. The table is compacted every `compact_every` batches, counted across restarts.
    """

    def __init__(
        self, table: KeyedTable, folder: str, compact_every: int = COMPACTION_INTERVAL
    ):
        super().__init__(table.spark, folder)
        self.table = table.create()
        self._compact_every = compact_every
        self._counts = self.journal(
            "counts", "accepted BIGINT, dropped_without_id BIGINT", fold=_sum_counts
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_clean_records(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        observed = batch.observe(
            observation,
            F.count("id").alias("accepted"),
            F.count_if(F.col("id").isNull()).alias("dropped_without_id"),
        )
        self.table.upsert(observed.filter(F.col("id").isNotNull()))
        counts = (
            F.lit(count).cast("long").alias(name)
            for name, count in observation.get.items()
        )
        self._counts.append(
            batch_id, self.spark.range(1, numPartitions=1).select(*counts)
        )
        logger.info("Ingested batch %d: %s", batch_id, observation.get)
        if (batch_id + 1) % self._compact_every == 0:
            self.table.compact()

    def counts(self) -> dict[str, int]:
        """Return the `accepted` and `dropped_without_id` totals across all runs.

        Each record with a usable language is counted exactly once.
        """
        return _sum_counts(self._counts.read()).first().asDict()

    def result(self) -> DataFrame:
        return self.table.read()


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns)
    )


def ingest_partitions(messages: DataFrame, folder: str) -> DataFrame:
    """Ingest a stream of `log_partition`, `log_offset`, `sent_at` and `value`; return the table.

    Messages are unkeyed, so one repository's messages span partitions. The latest `sent_at` wins,
    with ties broken by highest partition and offset, so partition lag does not affect the result.
    """
    table = open_job_table(messages.sparkSession, folder, PARTITIONED_ROW_SCHEMA)
    return Ingest(table, folder).catch_up(messages)


@job
def stream_ingest_repos(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Ingest the log as a stream into a table keyed by id, and return the table."""
    folder = folder or new_scratch_path(spark, "ingest")
    return Ingest(open_job_table(spark, folder), folder).catch_up(
        MESSAGES.stream(spark, data_dir)
    )
