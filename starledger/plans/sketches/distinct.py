"""Approximate distinct counts of repositories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.records import has_usable_language
from starledger.functions.times import utc_date, week_start
from starledger.jobs import job
from starledger.operators.aggregates import merge_group
from starledger.sources.outputs import append_files, read_back
from starledger.sources.scratch import materialize, new_scratch_path
from starledger.sources.tables import SIGHTINGS

# Sketches have 2 ** 14 buckets, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def store_daily_sketches(sightings: DataFrame, folder: str) -> DataFrame:
    """Append a HyperLogLog sketch of the ids per day and language; return all stored sketches.

    Each sketch is at most 16 KB. Reprocessed sightings are not double-counted.
    """
    sketches = (
        sightings.filter(has_usable_language())
        .groupBy(utc_date("polled_at").alias("poll_date"), "language")
        .agg(F.hll_sketch_agg("id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    append_files(sketches, folder)
    return read_back(sketches, folder)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids over a cube of day and language; a null dimension means all values."""
    distinct_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("poll_date", "language").agg(distinct_count.alias("repos"))


def estimate_weekly_overlaps(sightings: DataFrame) -> DataFrame:
    """Estimate the number of ids in the union and intersection of each pair of weeks.

    Unlike HyperLogLog, Theta sketches support intersection. Only the sketches, one per week, are
    paired, using an equi-join on the start dates (Mondays) of later weeks.
    """
    weekly_sketches = materialize(
        sightings.select(
            "id", week_start(utc_date("polled_at")).alias("week"), merge_group()
        )
        .groupBy("week", "merge_group")
        .agg(F.theta_sketch_agg("id", HLL_LG_CONFIG_K).alias("sketch"))
        .groupBy("week")
        .agg(F.theta_union_agg("sketch", HLL_LG_CONFIG_K).alias("sketch")),
        "weekly-sketches",
    )
    remaining_weeks = (
        F.datediff(weekly_sketches.agg(F.max("week")).scalar(), "week_a") / 7
    )
    week_pairs = (
        weekly_sketches.toDF("week_a", "sketch_a")
        .withColumn("weeks_left", remaining_weeks.cast("int"))
        .filter(F.col("weeks_left") > 0)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), "weeks_left")))
        .withColumn("week_b", F.date_add("week_a", 7 * F.col("ahead")))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", HLL_LG_CONFIG_K)
    )
    raw_intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    intersection_size = F.least(raw_intersection_size, union_size)
    return week_pairs.join(weekly_sketches.toDF("week_b", "sketch_b"), "week_b").select(
        "week_a",
        "week_b",
        union_size.alias("in_either"),
        intersection_size.alias("in_both"),
    )


@job
def approx_distinct_repos(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Estimate distinct repositories by day and language from small stored sketches."""
    folder = folder or new_scratch_path(spark, "daily-sketches")
    return estimate_distinct_counts(
        store_daily_sketches(SIGHTINGS.read(spark, data_dir), folder)
    )


@job
def approx_weekly_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many repositories any two weeks of polling have in common."""
    return estimate_weekly_overlaps(SIGHTINGS.read(spark, data_dir))
