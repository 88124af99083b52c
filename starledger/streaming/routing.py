"""Jobs that forward raw messages unchanged. They need the log in `seq` order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.times import micros_between, utc_date, whole_seconds_between
from starledger.jobs import job
from starledger.operators.messages import decode
from starledger.operators.sequences import max_before, with_running_columns
from starledger.schemas import MESSAGE_SCHEMA, as_ddl
from starledger.sources.scratch import materialize
from starledger.streaming.base import MicroBatchJob
from starledger.streaming.state import (
    clustered_by_day,
    checked_last_seq,
    filter_unseen_rows,
)
from starledger.streaming.steps import catch_up_in_order


class PayloadDeduplicator(MicroBatchJob):
    """Deduplicates payloads within each UTC send date, no matter how late the duplicates arrive.

    Within a batch, payloads are compared byte for byte. Across batches the state holds only their
    SHA-256 digests.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._front = self.journal("front", "seq BIGINT")
        self._seen = self.journal(
            "seen", "day DATE, digest BINARY", fold=clustered_by_day
        )
        self._passed = self.journal("passed", MESSAGE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.groupBy(_day(), "value").agg(
            F.min("seq").alias("seq"),
            F.min_by("sent_at", "seq").alias("sent_at"),
            F.max("seq").alias("last_seq"),
        )
        deduplicated = materialize(deduplicated.select("*", _digest()), "firsts")
        (last_seq,) = self._front.read(before=batch_id).first() or (None,)
        self._front.replace(
            batch_id, deduplicated.agg(checked_last_seq(last_seq, last="last_seq"))
        )
        unseen = filter_unseen_rows(deduplicated, ["digest"], self._seen, batch_id)
        emitted = self._passed.append(batch_id, unseen.select(*MESSAGE_SCHEMA.names))
        self._seen.append(batch_id, clustered_by_day(emitted.select(_day(), _digest())))

    def result(self) -> DataFrame:
        return self._passed.read()


def _day() -> Column:
    return utc_date("sent_at").alias("day")


def _digest() -> Column:
    """Return the payload's SHA-256 digest. Null maps to empty bytes, which no digest can equal."""
    return F.coalesce(F.unhex(F.sha2("value", 256)), F.lit(b"")).alias("digest")


class LatenessRouter(MicroBatchJob):
    """Routes each message to the late output or the on-time output.

    A message is late if one before it in the log was sent more than `tolerance` after it. Unlike a
    watermark, which advances only between batches, this does not depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tolerance: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self._tolerance_micros = tolerance // timedelta(microseconds=1)
        self._front = self.journal("front", "seq BIGINT, newest_micros BIGINT")
        self._routed = self.journal(
            "messages",
            f"{as_ddl(MESSAGE_SCHEMA)}, newest_before TIMESTAMP, output STRING",
            partition_by=["output"],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last_seq, prior_max_micros = self._front.read(before=batch_id).first() or (
            None,
            None,
        )
        prior_max_sent_at = F.timestamp_micros(F.lit(prior_max_micros).cast("long"))
        new_max_micros = F.unix_micros(
            F.greatest(F.max("sent_at"), prior_max_sent_at)
        ).alias("newest_micros")
        self._front.replace(
            batch_id, batch.agg(checked_last_seq(last_seq), new_max_micros)
        )
        self._routed.append(batch_id, self._route(batch, prior_max_sent_at))

    def _route(self, batch: DataFrame, prior_max_sent_at: Column) -> DataFrame:
        is_late = micros_between("sent_at", "newest_before") > self._tolerance_micros
        return (
            with_running_columns(
                batch, [], ["seq"], newest_before=max_before(F.col("sent_at"))
            )
            .withColumn("newest_before", F.greatest("newest_before", prior_max_sent_at))
            .withColumn("output", F.when(is_late, "late").otherwise("on_time"))
        )

    def on_time(self) -> DataFrame:
        """Return the messages that arrived on time."""
        return (
            self._routed.read()
            .filter(F.col("output") == "on_time")
            .select(*MESSAGE_SCHEMA.names)
        )

    def result(self) -> DataFrame:
        late = self._routed.read().filter(F.col("output") == "late").drop("output")
        return late.withColumn(
            "late_seconds", whole_seconds_between("sent_at", "newest_before")
        )


@job
def stream_drop_repeats(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Deduplicate the log by payload and day, and return the retained messages."""
    deduplicated = catch_up_in_order(PayloadDeduplicator(spark, folder), data_dir)
    return decode(deduplicated, ["id"]).select("seq", "sent_at", "id")


@job
def stream_late_messages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Route messages that arrive long after newer ones to a side output, with their lateness."""
    return catch_up_in_order(LatenessRouter(spark, folder), data_dir).drop("value")
