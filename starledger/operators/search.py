"""Search for trending repositories: popular, recently created, and ranked by stars."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.defaults import POPULAR_STARS, RECENT_DAYS, TOP_K
from starledger.functions.times import end_of_day, utc_date, written_date
from starledger.operators.messages import catalog_to_records
from starledger.operators.ranking import top_k


@dataclass(frozen=True)
class Search:
    """Search settings. Both `min_stars` and the cutoff date are exclusive lower bounds."""

    min_stars: int = POPULAR_STARS
    window_days: int = RECENT_DAYS
    top_k: int = TOP_K

    def cutoff(self, as_of: Column | date) -> Column:
        """Return the latest creation date that is too old to match."""
        return F.date_sub(F.lit(as_of), self.window_days)

    def matches_record(self, as_of: Column | date) -> Column:
        """Return a predicate for popular, recent records, using the creation date as written."""
        return (F.col("stars") > self.min_stars) & (
            written_date("created_at") > self.cutoff(as_of)
        )

    def matches_catalog_entry(self, as_of: date) -> Column:
        """Return a predicate for popular, recent catalog entries. Both filters are pushed down."""
        return (F.col("stargazers_count") > self.min_stars) & (
            F.col("created_at") >= end_of_day(self.cutoff(as_of))
        )


TRENDING = Search()


def search_catalog(
    catalog: DataFrame, as_of: date, config: Search = TRENDING
) -> DataFrame:
    """Return the top matching catalog entries as records, with their rank in `place`."""
    matches = catalog_to_records(catalog.filter(config.matches_catalog_entry(as_of)))
    return top_k(matches, "stars", config.top_k)


def build_daily_rankings(sightings: DataFrame, config: Search = TRENDING) -> DataFrame:
    """Run the search for every poll date, using each repository's latest sighting of that day.

    Returns `poll_date`, `id`, `stars`, `place` and the `seq` of the ranked sighting. The predicate
    is evaluated before the shuffle, so only numeric values are aggregated and shuffled.
    """
    matching_stars = F.when(config.matches_record(F.col("poll_date")), F.col("stars"))
    daily_latest = (
        sightings.withColumn("poll_date", utc_date("polled_at"))
        .select("poll_date", "id", "seq", matching_stars.alias("stars"))
        .groupBy("poll_date", "id")
        .agg(F.max("seq").alias("seq"), F.max_by("stars", "seq").alias("stars"))
    )
    return top_k(
        daily_latest.filter(F.col("stars").isNotNull()),
        "stars",
        config.top_k,
        ["poll_date"],
    )
