"""Daily star growth per repository. All transformations take daily readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.defaults import TOP_K
from starledger.jobs import job
from starledger.operators import ranking
from starledger.operators.readings import (
    daily_window,
    get_daily_readings,
    day_range_window,
)
from starledger.sources.tables import SIGHTINGS


def forward_fill_days(readings: DataFrame) -> DataFrame:
    """Forward-fill stars to one row per repository and day, from its first reading to its last."""
    days_until_next = F.datediff(F.lead("poll_date").over(daily_window()), "poll_date")
    intervals = readings.withColumns(
        {
            "gain": F.col("stars") - F.lag("stars").over(daily_window()),
            "days_to_fill": F.zeroifnull(days_until_next - 1),
        }
    )
    is_observed = F.col("offset") == 0
    return intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "days_to_fill"))
    ).select(
        "id",
        F.date_add("poll_date", "offset").alias("poll_date"),
        "stars",
        is_observed.alias("observed"),
        F.when(is_observed, F.col("gain")).otherwise(0).alias("gain"),
    )


def rank_by_star_growth(
    readings: DataFrame, lookback_days: int = 7, top_k: int = TOP_K
) -> DataFrame:
    """Rank repositories daily by stars gained since their first reading in the lookback window."""
    baseline = F.first(F.struct("poll_date", "stars")).over(
        day_range_window(-lookback_days, -1)
    )
    gains = readings.withColumn("base", baseline).select(
        "poll_date",
        "id",
        "stars",
        F.col("base.poll_date").alias("base_date"),
        (F.col("stars") - F.col("base.stars")).alias("gain"),
    )
    top_gains = ranking.top_k(
        gains.filter(F.col("gain") > 0), "gain", top_k, ["poll_date"]
    )
    return top_gains.select("poll_date", "id", "place", "stars", "base_date", "gain")


def find_spikes(
    readings: DataFrame,
    min_gain: int = 100,
    factor: int = 5,
    lookback_days: int = 7,
    min_periods: int = 3,
) -> DataFrame:
    """Return one-day gains of at least `min_gain` that exceed `factor` times the baseline.

    The baseline is the median one-day gain over the preceding `lookback_days`, and requires at
    least `min_periods` values. The median is robust to earlier spikes.
    """
    is_consecutive_day = (
        F.datediff("poll_date", F.lag("poll_date").over(daily_window())) == 1
    )
    gain = F.when(
        is_consecutive_day, F.col("stars") - F.lag("stars").over(daily_window())
    )
    return (
        readings.withColumn("gain", gain)
        .filter(F.col("gain").isNotNull())
        .withColumn(
            "history", F.collect_list("gain").over(day_range_window(-lookback_days, -1))
        )
        .filter((F.col("gain") >= min_gain) & (F.size("history") >= min_periods))
        .select(
            "id",
            "poll_date",
            "stars",
            "gain",
            _array_median("history").alias("usual_gain"),
        )
        .filter(F.col("gain") > factor * F.col("usual_gain"))
    )


def _array_median(column: str) -> Column:
    values = F.sort_array(column)
    count = F.size(column)
    lower = F.get(values, F.shiftright(count - 1, 1))
    upper = F.get(values, F.shiftright(count, 1))
    return (lower.cast("double") + upper) / 2


@job
def daily_star_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular polls into a continuous daily series of stars and gains per repository."""
    return forward_fill_days(get_daily_readings(SIGHTINGS.read(spark, data_dir)))


@job
def fastest_rising_repos(
    spark: SparkSession, data_dir: str, *, top_k: int = TOP_K
) -> DataFrame:
    """Rank repositories each day by stars gained in the past week."""
    return rank_by_star_growth(
        get_daily_readings(SIGHTINGS.read(spark, data_dir)), top_k=top_k
    )


@job
def star_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a repository's star gain far exceeded its baseline."""
    return find_spikes(get_daily_readings(SIGHTINGS.read(spark, data_dir)))
