"""Reports that list stored repositories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.defaults import RECENT_DAYS, STORED_DAY, TOP_K
from starledger.functions.times import age_days, written_date
from starledger.jobs import job
from starledger.operators import ranking
from starledger.operators.sequences import sum_before
from starledger.sources.outputs import write_table
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import STORED_REPOS


def compute_repo_ages(
    repos: DataFrame, as_of: date, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute creation dates and ages. The cutoff day counts as new for reports, not searches."""
    age = F.col("age_days")
    return (
        repos.select("id", written_date("created_at").alias("created_date"))
        .withColumn("age_days", age_days("created_date", as_of))
        .withColumn("new_for_search", age.isNotNull() & (age < recent_days))
        .withColumn("new_for_report", age.isNotNull() & (age <= recent_days))
    )


def rank_by_stars(repos: DataFrame) -> DataFrame:
    """Return all repositories ordered by stars, with their rank and cumulative star count."""
    projected = repos.select("id", "name", "language", "stars")
    ranked = ranking.rank_all(
        projected, "stars", stars_before=sum_before(F.col("stars"))
    )
    cumulative_stars = F.col("stars_before") + F.zeroifnull("stars")
    return ranked.select(
        *projected.columns, "place", cumulative_stars.alias("stars_so_far")
    )


def get_top_repos_per_language(repos: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return the most-starred repositories per language, excluding null star counts."""
    ranked = ranking.top_k(
        repos.filter(F.col("stars").isNotNull()), "stars", top_k, ["language"]
    )
    return ranked.select("language", "id", "place", "name", "stars", "forks")


@job
def repo_ages(
    spark: SparkSession, data_dir: str, *, as_of: date = STORED_DAY
) -> DataFrame:
    """Compute each stored repository's age and flag whether it is new for searches and reports."""
    return compute_repo_ages(STORED_REPOS.read(spark, data_dir), as_of)


@job
def export_repos_by_stars(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Export all stored repositories ranked by stars, to files whose names sort in rank order."""
    ranked = rank_by_stars(STORED_REPOS.read(spark, data_dir))
    return write_table(ranked, folder or new_scratch_path(spark, "ranking"))


@job
def top_repos_per_language(
    spark: SparkSession, data_dir: str, *, top_k: int = TOP_K
) -> DataFrame:
    """List the ten most-starred stored repositories per language."""
    return get_top_repos_per_language(STORED_REPOS.read(spark, data_dir), top_k)
