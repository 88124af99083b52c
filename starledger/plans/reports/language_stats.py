"""Per-language star statistics and trends over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.defaults import POPULAR_STARS, RECENT_DAYS, STORED_DAY
from starledger.functions.records import has_usable_language, is_recent
from starledger.functions.times import utc_date
from starledger.jobs import job
from starledger.operators.aggregates import median_and_sums, share_of_total
from starledger.sources.tables import CATALOG, STORED_REPOS


def compute_language_star_stats(
    repos: DataFrame, popular_stars: int = POPULAR_STARS
) -> DataFrame:
    """Compute totals and the mean, exact median and share of stars for each language."""
    stats = median_and_sums(
        repos,
        ["language"],
        "stars",
        repo_count=F.lit(1),
        starred=F.col("stars").isNotNull().cast("int"),
        total_stars=F.col("stars"),
        total_forks=F.col("forks"),
        popular_repos=(F.col("stars") > popular_stars).cast("int"),
    )
    return stats.select(
        "language",
        "repo_count",
        "total_stars",
        "total_forks",
        F.try_divide("total_stars", "starred").alias("mean_stars"),
        F.col("median").alias("median_stars"),
        "popular_repos",
        share_of_total("total_stars").alias("star_share"),
    )


def compare_periods(
    repos: DataFrame, as_of: date, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Compare new repositories per language in the recent and previous equal-length periods."""
    recent = is_recent(as_of, recent_days)
    counts = (
        repos.filter(is_recent(as_of, 2 * recent_days + 1))
        .groupBy("language")
        .agg(
            F.count_if(recent).alias("recent_count"),
            F.count_if(~recent).alias("previous_count"),
        )
    )
    count_change = F.col("recent_count") - F.col("previous_count")
    return counts.withColumns(
        {
            "recent_share": share_of_total("recent_count"),
            "previous_share": share_of_total("previous_count"),
            "growth": F.try_divide(count_change, "previous_count"),
        }
    )


def roll_up_creations(catalog: DataFrame) -> DataFrame:
    """Count repositories per language by month, year and all time; a null language is the total.

    Only monthly counts are computed from the catalog. Coarser levels are rolled up from them.
    """
    monthly_counts = (
        catalog.filter(has_usable_language())
        .groupBy(F.trunc(utc_date("created_at"), "month").alias("month"), "language")
        .agg(F.count("*").alias("repos"), F.sum("stargazers_count").alias("stars"))
    )
    month = F.col("month").cast("string")
    periods = F.array(month.substr(1, 7), month.substr(1, 4), F.lit("all"))
    rollup = (
        monthly_counts.withColumn("period", F.explode(periods))
        .groupingSets([("period", "language"), ("period",)], "period", "language")
        .agg(F.sum("repos").alias("repo_count"), F.sum("stars").alias("total_stars"))
    )
    period_total = F.max("repo_count").over(Window.partitionBy("period"))
    return rollup.withColumn("repo_share", F.col("repo_count") / period_total)


@job
def language_star_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute star and fork statistics per language for the stored repositories."""
    return compute_language_star_stats(STORED_REPOS.read(spark, data_dir))


@job
def language_trend_change(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = STORED_DAY,
    recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Report the period-over-period change in new repositories per language."""
    return compare_periods(STORED_REPOS.read(spark, data_dir), as_of, recent_days)


@job
def language_creation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog repositories per language by creation month, year and all time."""
    return roll_up_creations(CATALOG.read(spark, data_dir))
