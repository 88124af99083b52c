"""Track changes in the daily trending rankings. Days without a poll are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.jobs import job
from starledger.operators.readings import daily_window, poll_days
from starledger.operators.search import TRENDING, Search, build_daily_rankings
from starledger.sources.tables import SIGHTINGS


def compute_rank_changes(sightings: DataFrame, search: Search = TRENDING) -> DataFrame:
    """Compare each poll day's ranking with the previous one and classify each id's `movement`."""
    rankings = build_daily_rankings(sightings, search).join(
        poll_days(sightings), "poll_date"
    )
    # Emit each entry twice: as its own day's rank and as the next poll day's previous rank.
    unpivoted = rankings.unpivot(
        ["id", "place"], ["poll_date", "next_poll_date"], "role", "day"
    )
    is_current_day = F.col("role") == "poll_date"
    rank_pairs = (
        unpivoted.filter(F.col("day").isNotNull())
        .groupBy(F.col("day").alias("poll_date"), "id")
        .agg(
            F.max(F.when(is_current_day, F.col("place"))).alias("place"),
            F.max(F.when(~is_current_day, F.col("place"))).alias("previous_place"),
        )
    )
    rank = F.col("place")
    previous_rank = F.col("previous_place")
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return rank_pairs.withColumn("movement", movement)


def find_streaks(sightings: DataFrame, search: Search = TRENDING) -> DataFrame:
    """Find each repository's streaks of consecutive poll days in the rankings."""
    rankings = build_daily_rankings(sightings, search).join(
        poll_days(sightings), "poll_date"
    )
    # Gaps and islands: the day number minus the id's row number is constant within a streak.
    streak_id = F.col("day_number") - F.row_number().over(daily_window())
    return (
        rankings.withColumn("streak", streak_id)
        .groupBy("id", "streak")
        .agg(
            F.min("poll_date").alias("first_date"),
            F.max("poll_date").alias("last_date"),
            F.count("*").cast("int").alias("poll_days"),
            F.min("place").alias("best_place"),
            (F.max_by("stars", "poll_date") - F.min_by("stars", "poll_date")).alias(
                "star_gain"
            ),
        )
        .drop("streak")
    )


@job
def trending_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries, exits and rank changes in the daily top ten since the previous poll day."""
    return compute_rank_changes(SIGHTINGS.read(spark, data_dir))


@job
def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long repositories stay in the daily top ten."""
    return find_streaks(SIGHTINGS.read(spark, data_dir))
