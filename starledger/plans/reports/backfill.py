"""Backfill daily language reports without rebuilding the keyed table for each day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.defaults import FIRST_DAY, LAST_DAY, RECENT_DAYS
from starledger.functions.records import has_usable_language
from starledger.functions.times import end_of_day, utc_date, written_date
from starledger.jobs import job
from starledger.operators.latest import latest_per_key
from starledger.operators.ranking import rank_languages
from starledger.sources.daily_table import DailyTable
from starledger.sources.files import hash_path
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import SIGHTINGS, STORED_REPOS


def build_daily_language_reports(
    stored: DataFrame,
    sightings: DataFrame,
    first_day: date,
    last_day: date,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Compute the keyed table's per-language counts as of the end of each day.

    Each row emits a +1 delta for its language on its effective date, and a -1 when it is superseded
    or is no longer recent. Cumulative sums of the deltas yield all days at once, so the cost scales
    with the number of sightings rather than repositories times days.
    """
    history = _build_validity_intervals(stored, sightings, first_day, last_day)
    history = history.withColumn(
        "too_old", F.date_add(written_date("created_at"), recent_days + 1)
    )
    recent_delta = F.when(F.col("too_old") > F.col("day"), 1).otherwise(0)
    deltas = F.array(
        _count_delta(F.col("day"), 1, recent_delta),
        _count_delta(F.col("until"), -1, 0),
        _count_delta(F.greatest("day", F.least("too_old", "until")), 0, -recent_delta),
    )
    daily_deltas = (
        history.select("language", F.inline(deltas))
        .filter(F.col("day") <= last_day)
        .groupBy("language", "day")
        .agg(F.sum("repos").alias("repos"), F.sum("recent").alias("recent"))
    )
    window = Window.partitionBy("language").orderBy("day")
    running_totals = daily_deltas.select(
        "language",
        F.sum("repos").over(window).alias("repo_count"),
        F.sum("recent").over(window).alias("recent_count"),
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(window), 1), F.lit(last_day)).alias(
            "through"
        ),
    )
    daily_counts = running_totals.filter(F.col("repo_count") > 0).select(
        F.explode(F.sequence("day", "through")).alias("report_date"),
        "language",
        "repo_count",
        "recent_count",
    )
    return rank_languages(daily_counts, "report_date")


def _count_delta(day: Column, repos: int, recent: Column | int) -> Column:
    return F.struct(
        day.alias("day"), F.lit(repos).alias("repos"), F.lit(recent).alias("recent")
    )


def _build_validity_intervals(
    stored: DataFrame, sightings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each id's `language` and `created_at` per validity interval [`day`, `until`)."""
    updates = sightings.filter(
        has_usable_language() & (F.col("polled_at") < end_of_day(last_day))
    )
    versions = updates.unionByName(stored.drop("seq"), allowMissingColumns=True).select(
        "id",
        F.greatest(utc_date("polled_at"), F.lit(first_day)).alias("day"),
        "seq",
        "language",
        "created_at",
    )
    window = Window.partitionBy("id").orderBy("day")
    # Use a running maximum of `seq`, as a late-arriving sighting supersedes those of later days.
    effective_row = F.max(F.struct("seq", "language", "created_at")).over(window)
    valid_until = F.coalesce(
        F.lead("day").over(window), F.lit(last_day + timedelta(days=1))
    )
    return (
        latest_per_key(versions, ["id", "day"])
        .select("day", valid_until.alias("until"), effective_row.alias("row"))
        .select("day", "until", "row.language", "row.created_at")
    )


@job
def backfill_language_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    folder: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Compute and store both language reports for each day in a historical date range.

    The table `table_name` exposes exactly one version of each stored day to any Spark reader. Its
    default name is derived from the folder path.
    """
    stored = STORED_REPOS.read(spark, data_dir)
    sightings = SIGHTINGS.read(spark, data_dir)
    reports = build_daily_language_reports(stored, sightings, first_day, last_day)
    folder = folder or new_scratch_path(spark, "daily-reports")
    table = DailyTable(spark, folder, reports.schema, "report_date")
    table.replace_days(reports, first_day, last_day)
    stored_reports = table.register(
        table_name or f"daily_reports_{hash_path(spark, str(folder))}"
    )
    return stored_reports.filter(F.col("report_date").between(first_day, last_day))
