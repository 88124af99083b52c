"""Daily aggregations of the poll history. They leave at most one row per repository and day, so
windows and joins on `id` are not skewed by frequently polled repositories.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starledger.functions.times import utc_date


def get_daily_readings(sightings: DataFrame, *extra_fields: str) -> DataFrame:
    """Return `stars` per `id` and `poll_date`, from the latest sighting with non-negative stars.

    `extra_fields` are taken from the same sighting.
    """
    return (
        sightings.filter(F.col("stars") >= 0)
        .groupBy("id", utc_date("polled_at").alias("poll_date"))
        .agg(*(F.max_by(name, "seq").alias(name) for name in ("stars", *extra_fields)))
    )


def with_age(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog's `created_date` and the `age_days` at each reading; drop unmatched ids."""
    creation_dates = catalog.select("id", utc_date("created_at").alias("created_date"))
    return readings.join(creation_dates, "id").withColumn(
        "age_days", F.datediff("poll_date", "created_date")
    )


def poll_days(sightings: DataFrame) -> DataFrame:
    """Return each distinct `poll_date` with its `day_number` and `next_poll_date`.

    There is at most one row per calendar day, so the result carries a broadcast hint.
    """
    days = sightings.select(utc_date("polled_at").alias("day")).distinct()
    calendar = days.agg(F.sort_array(F.collect_list("day")).alias("days"))
    entries = F.transform(
        "days",
        lambda day, index: F.struct(
            day.alias("poll_date"),
            index.alias("day_number"),
            F.get("days", index + 1).alias("next_poll_date"),
        ),
    )
    return F.broadcast(calendar.select(F.inline(entries)))


def daily_window() -> WindowSpec:
    """Return a window partitioned by repository and ordered by poll date."""
    return Window.partitionBy("id").orderBy(F.unix_date("poll_date"))


def day_range_window(start: int, end: int) -> WindowSpec:
    """Return a daily window framed from `start` to `end` calendar days after the current row."""
    return daily_window().rangeBetween(start, end)
