"""Reconcile the sighting stream against the message stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    time_bucket,
    utc_date,
)
from starledger.jobs import job
from starledger.operators.joins import lookup, split_by_bitmap_filter
from starledger.operators.messages import decode
from starledger.operators.sequences import max_before, with_running_columns
from starledger.schemas import SIGHTING_SCHEMA
from starledger.sources.scratch import materialize
from starledger.sources.tables import MESSAGES, SIGHTINGS
from starledger.streaming.base import MicroBatchJob
from starledger.streaming.state import (
    clustered_by_day,
    resolve_revisions,
    net_revisions,
    build_day_filter,
    revision,
)


def union_sightings_and_messages(
    sightings: DataFrame, messages: DataFrame
) -> DataFrame:
    """Union both feeds into one stream of `id` and `moment`. Only sightings have a `seq`.

    A single query then reads both sources, so their offsets are checkpointed together.
    """
    polled = sightings.select("seq", "id", F.col("polled_at").alias("moment"), "name")
    sent = decode(messages, ["id"]).select("id", F.col("sent_at").alias("moment"))
    return polled.unionByName(
        sent.filter(F.col("id").isNotNull()), allowMissingColumns=True
    )


class UndeliveredSightings(MicroBatchJob):
    """Tracks sightings that have no message with the same id sent within `slack_seconds`.

    Either side may arrive arbitrarily late, so an unmatched sighting is emitted immediately and
    retracted when its message arrives. The input is a stream from `union_sightings_and_messages`.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, slack_seconds: int = 60
    ):
        super().__init__(spark, folder)
        self._slack_seconds = slack_seconds
        key_ddl = "day DATE, id BIGINT, slot BIGINT"
        self._spans = self.journal(
            "spans", f"{key_ddl}, start BIGINT, until BIGINT", fold=clustered_by_day
        )
        self._listed = self.journal(
            "undelivered",
            f"{key_ddl}, seq BIGINT, moment TIMESTAMP, name STRING, sign INT",
            fold=lambda revisions: clustered_by_day(net_revisions(revisions)),
        )
        self._exported = self.journal("to-republish", SIGHTING_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        slot = time_bucket("moment", self._slack_seconds)
        return stream.withColumns({"day": utc_date("moment"), "slot": slot})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(self._condense(batch), "arrivals")
        sightings = incoming.filter(F.col("seq").isNotNull()).drop("start", "until")
        spans = incoming.filter(F.col("seq").isNull()).drop("seq", "moment", "name")
        self._spans.append(batch_id, clustered_by_day(spans))
        prior_spans, prior_unmatched = self._state_near(incoming, batch_id)
        unmatched = find_uncovered_sightings(
            sightings.unionByName(prior_unmatched), spans.unionByName(prior_spans)
        )
        self._listed.append(
            batch_id, clustered_by_day(revision(prior_unmatched, unmatched))
        )

    def _condense(self, batch: DataFrame) -> DataFrame:
        """Aggregate to one row per sighting, and one message row per repository and time slot.

        The slot width equals the slack, so a slot's messages cover one contiguous span from
        `start` to `until`, in microseconds.
        """
        event_micros = F.unix_micros("moment")
        slack_micros = self._slack_seconds * MICROS_PER_SECOND
        is_message = F.col("seq").isNull()
        return batch.groupBy("day", "id", "slot", "seq", "name").agg(
            F.min("moment").alias("moment"),
            F.when(is_message, F.min(event_micros) - slack_micros).alias("start"),
            F.when(is_message, F.max(event_micros) + slack_micros).alias("until"),
        )

    def _state_near(
        self, incoming: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Load prior spans and unmatched sightings in or adjacent to the slots of `incoming`."""
        spans = self._spans.read(before=batch_id)
        revisions = self._listed.read(before=batch_id)
        if not self._listed.has_batches(before=batch_id):
            return spans, resolve_revisions(revisions)
        day_filter = build_day_filter(
            incoming, math.ceil(self._slack_seconds / SECONDS_PER_DAY)
        )
        nearby_slots = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
        slots = incoming.select("id", nearby_slots.alias("slot")).distinct()
        spans = spans.filter(day_filter).join(slots, slots.columns, "semi")
        revisions = lookup(
            revisions.filter(day_filter), slots, slots.columns, spread_by="seq"
        )
        return materialize(spans, "spans"), materialize(
            resolve_revisions(revisions), "listed"
        )

    def result(self) -> DataFrame:
        unmatched = resolve_revisions(self._listed.read())
        return unmatched.select("seq", "id", F.col("moment").alias("polled_at"), "name")

    def export(self, history: DataFrame) -> DataFrame:
        """Write the full, deduplicated rows of the undelivered sightings for `publish_sightings`.

        This replaces any earlier batch's export under `to-republish` in the job's folder.
        """
        batch_id = self._listed.last_batch()
        if batch_id is None:
            return self._exported.read()
        unmatched_seqs = self.result().select("seq")
        candidates, _ = split_by_bitmap_filter(history, unmatched_seqs, ["seq"])
        return self._exported.replace(
            batch_id, candidates.distinct().join(unmatched_seqs, "seq", "semi")
        )


def find_uncovered_sightings(sightings: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the distinct sightings whose `moment` is outside every inclusive span for their id.

    Uses a sweep line: each sighting is compared with the maximum end of the preceding spans.
    A range join would instead compare every sighting of a busy repository with every span.
    """
    points = sightings.withColumn("start", F.unix_micros("moment"))
    timeline = points.unionByName(spans, allowMissingColumns=True)
    # Spans have a null seq, so they sort before sightings with the same start.
    with_max_end = with_running_columns(
        timeline, ["id"], ["start", "seq"], reached=max_before(F.col("until"))
    )
    is_uncovered = F.col("reached").isNull() | (F.col("reached") < F.col("start"))
    return (
        with_max_end.filter(F.col("seq").isNotNull() & is_uncovered)
        .select(*sightings.columns)
        .distinct()
    )


@job
def stream_unpublished_sightings(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Find the sightings that the producer saw but never delivered, for republishing."""
    combined = union_sightings_and_messages(
        SIGHTINGS.stream(spark, data_dir), MESSAGES.stream(spark, data_dir)
    )
    undelivered = UndeliveredSightings(spark, folder)
    undelivered.catch_up(combined)
    exported = undelivered.export(SIGHTINGS.read(spark, data_dir))
    return exported.select("seq", "id", "polled_at", "name")
