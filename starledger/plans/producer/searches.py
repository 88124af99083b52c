"""Search the repository catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.defaults import LAST_DAY
from starledger.functions.times import age_days, utc_date
from starledger.jobs import job
from starledger.operators.messages import catalog_to_records
from starledger.operators.ranking import top_k
from starledger.operators.search import TRENDING, Search
from starledger.sources.tables import CATALOG, SAVED_SEARCHES

MAX_BROADCAST_SEARCHES = 100_000


def find_all_matches(
    catalog: DataFrame, as_of: date, search: Search = TRENDING
) -> DataFrame:
    """Return all catalog entries that match the search, ignoring its result limit."""
    return catalog.filter(search.matches_catalog_entry(as_of)).select(
        "id",
        F.col("full_name").alias("name"),
        F.col("stargazers_count").alias("stars"),
        "language",
        utc_date("created_at").alias("created_date"),
        search.cutoff(as_of).cast("string").alias("cutoff"),
    )


def run_searches(catalog: DataFrame, searches: DataFrame, as_of: date) -> DataFrame:
    """Return ranked results for multiple searches using a single catalog scan.

    The lookback windows split the catalog into age buckets, so a search's age and language filters
    match either all or none of a (language, bucket) group. Only the top k rows of each group can
    appear in the results, so only those rows are joined with the searches.
    """
    search_stats = searches.agg(
        F.count("*").alias("searches"),
        F.zeroifnull(F.max("top_k")).alias("top_k"),
        F.min("min_stars").alias("min_stars"),
        F.collect_set("window_days").alias("windows"),
    ).first()
    lookback_windows = F.lit(search_stats.windows).cast("array<int>")
    age_bucket = F.size(
        F.filter(lookback_windows, lambda days: F.col("age_days") < days)
    )
    candidates = catalog.filter(
        F.col("stargazers_count") > search_stats.min_stars
    ).select(
        "id",
        F.col("full_name").alias("name"),
        F.col("stargazers_count").alias("stars"),
        "language",
        age_days(utc_date("created_at"), as_of).alias("age_days"),
    )
    bucketed = candidates.withColumn("band", age_bucket).filter(F.col("band") > 0)
    top_repos = top_k(bucketed, "stars", search_stats.top_k, ["language", "band"]).drop(
        "place"
    )

    if search_stats.searches <= MAX_BROADCAST_SEARCHES:
        searches = F.broadcast(searches)
    # Use both the repository's language and null as join keys; null means any language.
    join_keys = F.explode(F.array_distinct(F.array("language", F.lit(None))))
    matches = top_repos.withColumn("scope", join_keys).join(
        searches.withColumnRenamed("language", "wanted"),
        F.col("scope").eqNullSafe(F.col("wanted"))
        & (F.col("stars") > F.col("min_stars"))
        & (F.col("age_days") < F.col("window_days")),
    )
    return (
        top_k(matches, "stars", search_stats.top_k, ["search_id"])
        .filter(F.col("place") <= F.col("top_k"))
        .select("search_id", "id", "place", "name", "stars")
    )


@job
def format_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full catalog to the published record schema."""
    return catalog_to_records(CATALOG.read(spark, data_dir))


@job
def popular_recent_repos(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_DAY
) -> DataFrame:
    """List every repository that is both popular and new."""
    return find_all_matches(CATALOG.read(spark, data_dir), as_of)


@job
def saved_search_results(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_DAY
) -> DataFrame:
    """Run all saved searches against the catalog in one pass."""
    searches = SAVED_SEARCHES.read(spark, data_dir)
    return run_searches(CATALOG.read(spark, data_dir), searches, as_of)
