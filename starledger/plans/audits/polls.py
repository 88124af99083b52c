"""Audits of the poll history: records dropped by the language filter, and polling gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.records import has_usable_language
from starledger.functions.times import utc_date
from starledger.jobs import job
from starledger.operators.joins import lookup
from starledger.operators.readings import daily_window, poll_days
from starledger.sources.tables import SIGHTINGS


def find_language_filter_losses(sightings: DataFrame) -> DataFrame:
    """Return repositories whose latest sighting has no usable language, with any stored values."""
    accepted_record = F.when(
        has_usable_language(), F.struct("seq", "language", "stars")
    )
    latest_state = sightings.groupBy("id").agg(
        F.max(accepted_record).alias("kept"),
        F.max("seq").alias("last_seq"),
        F.max_by("stars", "seq").alias("latest_stars"),
    )
    affected_repos = latest_state.filter(
        ~F.col("last_seq").eqNullSafe(F.col("kept.seq"))
    )
    rejected = sightings.filter(~has_usable_language()).select("id", "seq")
    never_stored = F.col("kept").isNull()
    return (
        lookup(
            rejected.distinct(),
            affected_repos,
            ["id"],
            spread_by="seq",
            skewed_like=rejected,
        )
        .filter(never_stored | (F.col("seq") > F.col("kept.seq")))
        .groupBy(
            "id",
            F.when(never_stored, "never_stored").otherwise("frozen").alias("outcome"),
            F.col("kept.language").alias("kept_language"),
            F.col("kept.stars").alias("kept_stars"),
            "latest_stars",
        )
        .agg(F.count("*").alias("dropped"))
    )


def find_sighting_gaps(sightings: DataFrame) -> DataFrame:
    """Return date gaps between a repository's sightings, counting days with no polls as outages."""
    repo_days = sightings.select(
        "id", utc_date("polled_at").alias("poll_date")
    ).distinct()
    previous_date = F.lag("poll_date").over(daily_window())
    poll_days_between = (
        F.col("day_number") - F.lag("day_number").over(daily_window()) - 1
    )
    missing_days = F.datediff("poll_date", previous_date) - 1
    return (
        repo_days.join(poll_days(sightings), "poll_date")
        .select(
            "id",
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub("poll_date", 1).alias("gap_end"),
            missing_days.alias("missing_days"),
            (missing_days - poll_days_between).alias("outage_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


@job
def language_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories that the language filter excludes entirely or leaves with a stale row."""
    return find_language_filter_losses(SIGHTINGS.read(spark, data_dir))


@job
def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in poll coverage, distinguishing outages from per-repository misses."""
    return find_sighting_gaps(SIGHTINGS.read(spark, data_dir))
