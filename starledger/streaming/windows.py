"""Exact aggregates per time window and language.

Distinct counts are not additive across batches, so these jobs track the periods in which each
repository was active. A batch increments the stored counts only for activity not already counted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.times import utc_date, utc_hour
from starledger.jobs import job
from starledger.operators.messages import parse_accepted_records
from starledger.sources.tables import MESSAGES
from starledger.streaming.base import MicroBatchJob
from starledger.streaming.state import (
    clustered_by_day,
    build_day_filter,
    filter_unseen_rows,
)


class HourlyActivity(MicroBatchJob):
    """Maintains message count, distinct repository count and max stars per hour and language."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._activity = self.journal(
            "activity",
            "day DATE, hour_start TIMESTAMP, language STRING, id BIGINT, messages BIGINT, "
            "max_stars BIGINT",
            fold=_aggregate_by_repo_and_hour,
        )
        self._figures = self.journal(
            "figures",
            "hour_start TIMESTAMP, language STRING, messages BIGINT, repos BIGINT, "
            "max_stars BIGINT",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_accepted_records(stream, ["id", "language", "stars"]).select(
            utc_date("sent_at").alias("day"),
            utc_hour("sent_at").alias("hour_start"),
            "language",
            "id",
            F.lit(1).alias("messages"),
            F.col("stars").alias("max_stars"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        group_keys = ["hour_start", "language"]
        batch_activity = self._activity.append(
            batch_id, _aggregate_by_repo_and_hour(batch)
        )
        unseen_activity = filter_unseen_rows(
            batch_activity, [*group_keys, "id"], self._activity, batch_id
        )
        new_repos = unseen_activity.select(*group_keys, F.lit(1).alias("repos"))
        aggregates = (
            self._figures.read(before=batch_id)
            .unionByName(batch_activity, allowMissingColumns=True)
            .unionByName(new_repos, allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("repos").alias("repos"),
                F.max("max_stars").alias("max_stars"),
            )
        )
        self._figures.replace(batch_id, aggregates)

    def result(self) -> DataFrame:
        return self._figures.read()


def _aggregate_by_repo_and_hour(activity: DataFrame) -> DataFrame:
    return clustered_by_day(
        activity.groupBy("day", "hour_start", "language", "id").agg(
            F.sum("messages").alias("messages"), F.max("max_stars").alias("max_stars")
        )
    )


class RollingActiveRepos(MicroBatchJob):
    """Maintains distinct repository counts per language over `window_days` windows sliding daily."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, window_days: int = 7
    ):
        super().__init__(spark, folder)
        self._window_days = window_days
        self._active = self.journal(
            "active",
            "day DATE, language STRING, id BIGINT",
            fold=_deduplicate_daily_activity,
        )
        self._figures = self.journal(
            "figures", "window_start DATE, language STRING, repos BIGINT"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = parse_accepted_records(stream, ["id", "language"])
        return records.select(utc_date("sent_at").alias("day"), "language", "id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_activity = self._active.append(
            batch_id, _deduplicate_daily_activity(batch)
        )
        prior_activity = self._active.read(before=batch_id)
        if self._active.has_batches(before=batch_id):
            in_affected_window = build_day_filter(
                batch_activity, margin=self._window_days - 1
            )
            prior_activity = prior_activity.filter(in_affected_window).join(
                batch_activity, ["language", "id"], "semi"
            )
        old_counts = count_rolling_distinct(prior_activity, self._window_days)
        new_counts = count_rolling_distinct(
            prior_activity.unionByName(batch_activity), self._window_days
        )
        aggregates = (
            self._figures.read(before=batch_id)
            .unionByName(old_counts.withColumn("repos", -F.col("repos")))
            .unionByName(new_counts)
            .groupBy("window_start", "language")
            .agg(F.sum("repos").alias("repos"))
        )
        self._figures.replace(batch_id, aggregates)

    def result(self) -> DataFrame:
        return self._figures.read()


def _deduplicate_daily_activity(active: DataFrame) -> DataFrame:
    return clustered_by_day(active.distinct())


def count_rolling_distinct(active: DataFrame, window_days: int) -> DataFrame:
    """Count distinct ids per `language` and sliding window, given each id's active days.

    An id is counted once per window, on its first active day in that window. Each `day` therefore
    contributes only to windows starting after the id's previous active day. Rows are
    pre-aggregated before being exploded into those windows.
    """
    previous_day = F.lag("day").over(
        Window.partitionBy("language", "id").orderBy("day")
    )
    num_windows = F.least(F.datediff("day", previous_day), F.lit(window_days))
    window_starts = F.sequence(F.date_sub("day", F.col("reach") - 1), "day")
    return (
        active.withColumn("reach", num_windows)
        .filter(F.col("reach") > 0)
        .groupBy("day", "language", "reach")
        .agg(F.count("*").alias("repos"))
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start", "language")
        .agg(F.sum("repos").alias("repos"))
    )


@job
def stream_hourly_activity(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count messages and distinct repositories by `sent_at` hour and language."""
    return HourlyActivity(spark, folder).catch_up(MESSAGES.stream(spark, data_dir))


@job
def stream_rolling_active_repos(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count distinct repositories published per language in each seven-day sliding window."""
    return RollingActiveRepos(spark, folder).catch_up(MESSAGES.stream(spark, data_dir))
