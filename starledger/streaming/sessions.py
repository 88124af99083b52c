"""Sessionization of repository polls, with sessions separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.times import MICROS_PER_SECOND, time_bucket, utc_date
from starledger.jobs import job
from starledger.sources.scratch import materialize
from starledger.sources.tables import SIGHTINGS
from starledger.streaming.base import MicroBatchJob
from starledger.streaming.state import (
    clustered_by_day,
    resolve_revisions,
    net_revisions,
    revision,
    filter_unseen_rows,
)


class PollSessions(MicroBatchJob):
    """Incrementally maintains a sessions table. A late sighting can extend or merge sessions.

    Each batch retracts the sessions it may affect and inserts the merged ones, so write volume
    scales with the batch size rather than the table size.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, gap_seconds: int = 60
    ):
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self._seen = self.journal("seen", "day DATE, seq BIGINT", fold=clustered_by_day)
        self._sessions = self.journal(
            "sessions",
            "id BIGINT, first_micros BIGINT, last_micros BIGINT, sightings BIGINT, "
            "min_stars BIGINT, max_stars BIGINT, sign INT",
            fold=lambda revisions: net_revisions(revisions).sortWithinPartitions(
                "first_micros"
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            utc_date("polled_at").alias("day"), "seq", "id", "polled_at", "stars"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.dropDuplicates(["day", "seq"])
        new_sightings = materialize(
            filter_unseen_rows(deduplicated, ["seq"], self._seen, batch_id), "sightings"
        )
        candidate_sessions = self._sessions_near(new_sightings, batch_id)
        partial_sessions = build_partial_sessions(
            new_sightings, self._gap_seconds
        ).unionByName(candidate_sessions)
        self._sessions.append(
            batch_id,
            revision(
                candidate_sessions,
                merge_partial_sessions(partial_sessions, self._gap_seconds),
            ),
        )
        self._seen.append(
            batch_id, clustered_by_day(new_sightings.select("day", "seq"))
        )

    def _sessions_near(self, sightings: DataFrame, batch_id: int) -> DataFrame:
        """Return stored sessions within the gap of their repository's time range in `sightings`."""
        revisions = self._sessions.read(before=batch_id)
        if not self._sessions.has_batches(before=batch_id):
            return resolve_revisions(revisions)
        polled_micros = F.unix_micros("polled_at")
        gap_micros = self._gap_seconds * MICROS_PER_SECOND
        time_bounds = [
            (F.min(polled_micros) - gap_micros).alias("earliest"),
            (F.max(polled_micros) + gap_micros).alias("latest"),
        ]
        # Prune the scan with the batch-wide time bounds, then filter by per-repository bounds.
        return resolve_revisions(
            revisions.filter(_overlaps(*sightings.agg(*time_bounds).first()))
            .join(sightings.groupBy("id").agg(*time_bounds), "id")
            .filter(_overlaps(F.col("earliest"), F.col("latest")))
            .select(*revisions.columns)
        )

    def result(self) -> DataFrame:
        return resolve_revisions(self._sessions.read()).select(
            "id",
            F.timestamp_micros("first_micros").alias("first_at"),
            F.timestamp_micros("last_micros").alias("last_at"),
            "sightings",
            "min_stars",
            "max_stars",
        )


def _overlaps(earliest: Column | int | None, latest: Column | int | None) -> Column:
    return (F.col("last_micros") >= earliest) & (F.col("first_micros") <= latest)


def build_partial_sessions(sightings: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate deduplicated sightings by repository and time bucket of `gap_seconds`.

    A bucket cannot contain a session boundary, and the time range bounds the number of buckets.
    This leaves few rows to sort per repository, regardless of how often it is polled.
    """
    polled_micros = F.unix_micros("polled_at")
    return (
        sightings.groupBy("id", time_bucket("polled_at", gap_seconds).alias("slot"))
        .agg(
            F.min(polled_micros).alias("first_micros"),
            F.max(polled_micros).alias("last_micros"),
            F.count("*").alias("sightings"),
            F.min("stars").alias("min_stars"),
            F.max("stars").alias("max_stars"),
        )
        .drop("slot")
    )


def merge_partial_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each repository's partial sessions that overlap or are at most `gap_seconds` apart."""
    repo_window = Window.partitionBy("id").orderBy("first_micros")
    previous_max_end = F.max("last_micros").over(
        repo_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.col("first_micros") - previous_max_end
    return (
        partial_sessions.withColumn(
            "after_break", idle_micros > gap_seconds * MICROS_PER_SECOND
        )
        .withColumn("session", F.count_if("after_break").over(repo_window))
        .groupBy("id", "session")
        .agg(
            F.min("first_micros").alias("first_micros"),
            F.max("last_micros").alias("last_micros"),
            F.sum("sightings").alias("sightings"),
            F.min("min_stars").alias("min_stars"),
            F.max("max_stars").alias("max_stars"),
        )
        .drop("session")
    )


@job
def stream_poll_sessions(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Sessionize the sightings stream into polling sessions per repository."""
    return PollSessions(spark, folder).catch_up(SIGHTINGS.stream(spark, data_dir))
