"""Two language reports: the top languages overall and among new repositories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.defaults import RECENT_DAYS, STORED_DAY, TOP_K
from starledger.functions.records import is_recent
from starledger.jobs import job
from starledger.operators.ranking import language_order, rank_languages
from starledger.sources.keyed_table import KeyedTable, open_job_table
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import STORED_REPOS


def count_languages(repos: DataFrame) -> DataFrame:
    """Return `repo_count` per language, in report order. Nulls form their own group."""
    counts = repos.groupBy("language").agg(F.count("*").alias("repo_count"))
    return counts.orderBy(*language_order())


def build_language_reports(
    repos: DataFrame, as_of: date, recent_days: int = RECENT_DAYS, top_k: int = TOP_K
) -> DataFrame:
    """Build the complete `top` and `recent` reports as one sorted DataFrame.

    Both use the same scan and date, so they stay consistent during concurrent writes or a date
    rollover.
    """
    counts = repos.groupBy("language").agg(
        F.count("*").alias("top"),
        F.count_if(is_recent(as_of, recent_days)).alias("recent"),
    )
    report_rows = counts.unpivot("language", ["top", "recent"], "report", "repo_count")
    return (
        rank_languages(report_rows.filter(F.col("repo_count") > 0), "report")
        .filter((F.col("report") == "recent") | (F.col("place") <= top_k))
        .select("report", "language", "repo_count", "place")
        .orderBy(F.desc("report"), "place")
    )


def report_on_table(
    table: KeyedTable, as_of: date, recent_days: int = RECENT_DAYS, top_k: int = TOP_K
) -> DataFrame:
    """Open a keyed table, creating it if absent, and compute both reports on it."""
    return build_language_reports(table.create().read(), as_of, recent_days, top_k)


@job
def top_languages(
    spark: SparkSession, data_dir: str, *, top_k: int = TOP_K
) -> DataFrame:
    """Report the ten languages with the most stored repositories."""
    return count_languages(STORED_REPOS.read(spark, data_dir)).limit(top_k)


@job
def recent_language_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = STORED_DAY,
    recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Count the stored repositories created in the last 30 days by language."""
    return count_languages(
        STORED_REPOS.read(spark, data_dir).filter(is_recent(as_of, recent_days))
    )


@job
def batch_language_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = STORED_DAY,
    folder: str | None = None
) -> DataFrame:
    """Load the stored repositories into a named keyed table and build both reports from it."""
    table = open_job_table(spark, folder or new_scratch_path(spark, "reports"))
    table.create(STORED_REPOS.read(spark, data_dir))
    return report_on_table(table, as_of)
