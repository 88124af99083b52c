"""Events that depend on a repository's earlier messages. These jobs need the log in `seq` order.

Each batch is unioned with one prior state row per repository. A window then treats the first
message of the batch like any other, so results do not depend on batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.records import changed_fields
from starledger.jobs import job
from starledger.operators.latest import latest_per_key
from starledger.operators.messages import parse_accepted_records
from starledger.operators.sequences import (
    max_before,
    with_running_columns,
    with_previous,
)
from starledger.schemas import KEYED_ROW_SCHEMA, RECORD_FIELDS
from starledger.sources.scratch import materialize
from starledger.sources.tables import STORED_REPOS
from starledger.streaming.base import MicroBatchJob
from starledger.streaming.state import clustered_by_id, get_prior_state, latest_by_id
from starledger.streaming.steps import catch_up_in_order

STAR_MILESTONES = (500, 1_000, 5_000, 10_000)


class ChangeFeed(MicroBatchJob):
    """Emits a change event for each message that inserts or modifies a row of the keyed table.

    `initial_rows` is the table snapshot preceding the log. The first batch copies it into state.
    """

    def __init__(self, initial_rows: DataFrame, folder: str | None = None):
        super().__init__(initial_rows.sparkSession, folder)
        self._initial_rows = initial_rows.select(*RECORD_FIELDS).to(KEYED_ROW_SCHEMA)
        self._rows = self.journal("rows", KEYED_ROW_SCHEMA, fold=latest_by_id)
        self._events = self.journal(
            "events",
            "seq BIGINT, id BIGINT, action STRING, changed_fields STRING, old_stars BIGINT, "
            "new_stars BIGINT, old_language STRING, new_language STRING",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_accepted_records(stream).select(*KEYED_ROW_SCHEMA.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_first_batch = not self._rows.has_batches(before=batch_id)
        table = (
            self._initial_rows if is_first_batch else self._rows.read(before=batch_id)
        )
        records = materialize(batch, "records")
        prior_state = materialize(
            latest_per_key(get_prior_state(table, records)), "held"
        )
        self._events.append(batch_id, build_change_events(prior_state, records))
        new_rows = records.unionByName(table) if is_first_batch else records
        self._rows.append(batch_id, latest_by_id(new_rows))

    def result(self) -> DataFrame:
        return self._events.read()


def build_change_events(prior_state: DataFrame, records: DataFrame) -> DataFrame:
    """Return the inserts and updates from applying `records` to `prior_state`, skipping no-ops."""
    combined = (
        records.withColumn("arrived", F.lit(True))
        .unionByName(prior_state, allowMissingColumns=True)
        .select("seq", "id", "arrived", F.struct(*RECORD_FIELDS).alias("record"))
    )
    old, new = F.col("previous"), F.col("record")
    transitions = with_previous(combined, ["id"], ["seq"], new)
    return transitions.filter(F.col("arrived") & ~old.eqNullSafe(new)).select(
        "seq",
        "id",
        F.when(old.isNull(), "insert").otherwise("update").alias("action"),
        F.when(old.isNotNull(), changed_fields(old, new)).alias("changed_fields"),
        old["stars"].alias("old_stars"),
        new["stars"].alias("new_stars"),
        old["language"].alias("old_language"),
        new["language"].alias("new_language"),
    )


class MilestoneAlerts(MicroBatchJob):
    """Alerts once per repository and milestone. State is each repository's maximum star count."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        milestones: Sequence[int] = STAR_MILESTONES,
    ):
        super().__init__(spark, folder)
        self._milestones = milestones
        self._highs = self.journal(
            "highs", "id BIGINT, seq BIGINT, stars BIGINT", fold=_highs
        )
        self._alerts = self.journal(
            "alerts",
            "id BIGINT, milestone INT, seq BIGINT, sent_at TIMESTAMP, stars BIGINT, "
            "previous_high BIGINT",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_accepted_records(stream, ["id", "stars"]).filter(
            F.col("stars").isNotNull()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self._highs.read(before=batch_id)
        counts = materialize(batch, "star-counts")
        prior_highs = materialize(_highs(get_prior_state(state, counts)), "held")
        combined = counts.unionByName(prior_highs, allowMissingColumns=True)
        self._alerts.append(
            batch_id, find_milestone_crossings(combined, self._milestones)
        )
        self._highs.append(batch_id, _highs(counts))

    def result(self) -> DataFrame:
        return self._alerts.read()


def find_milestone_crossings(counts: DataFrame, milestones: Sequence[int]) -> DataFrame:
    """Return rows that raise a repository's maximum stars from at most a milestone to above it."""
    stars = F.col("stars")
    previous_high = F.col("previous_high")
    milestone = F.col("milestone")
    return (
        with_running_columns(counts, ["id"], ["seq"], previous_high=max_before(stars))
        .filter(stars > previous_high)
        .withColumn("milestone", F.explode(F.lit(list(milestones))))
        .filter((previous_high <= milestone) & (stars > milestone))
        .select("id", "milestone", "seq", "sent_at", "stars", "previous_high")
    )


def _highs(counts: DataFrame) -> DataFrame:
    highs = counts.groupBy("id").agg(
        F.max("seq").alias("seq"), F.max("stars").alias("stars")
    )
    return clustered_by_id(highs)


@job
def stream_change_feed(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Emit a change event whenever a message modifies the keyed table."""
    return catch_up_in_order(
        ChangeFeed(STORED_REPOS.read(spark, data_dir), folder), data_dir
    )


@job
def stream_star_milestones(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Alert once when a repository is observed crossing 500, 1,000, 5,000 or 10,000 stars."""
    return catch_up_in_order(MilestoneAlerts(spark, folder), data_dir)
