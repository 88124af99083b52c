"""Star metrics by repository age. The transformations take daily readings with `age_days`."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.defaults import POPULAR_STARS, RECENT_DAYS
from starledger.functions.times import week_start
from starledger.jobs import job
from starledger.operators.aggregates import median_and_sums
from starledger.operators.readings import get_daily_readings, with_age
from starledger.sources.tables import CATALOG, SIGHTINGS


def compute_cohort_curves(
    readings: DataFrame,
    max_age_days: int = RECENT_DAYS,
    popular_stars: int = POPULAR_STARS,
) -> DataFrame:
    """Compute median stars and popular repository counts per creation week and age in days."""
    eligible_readings = readings.filter(F.col("age_days").between(0, max_age_days))
    curves = median_and_sums(
        eligible_readings.withColumn("cohort_week", week_start("created_date")),
        ["cohort_week", "age_days"],
        "stars",
        repos=F.lit(1),
        popular_repos=(F.col("stars") > popular_stars).cast("int"),
    )
    return curves.select(
        "cohort_week",
        "age_days",
        "repos",
        F.col("median").alias("median_stars"),
        "popular_repos",
    )


def estimate_popular_share_by_age(
    readings: DataFrame, popular_stars: int = POPULAR_STARS
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of repositories that are popular by each age.

    A repository is at risk only while under observation: after its first reading, and until it
    exceeds the threshold or is censored at its last reading. Each emits one entry and one exit
    event, which are aggregated so that the running sums process one row per day of age.
    """
    age = F.col("age_days")
    risk_intervals = (
        readings.filter(age >= 0)
        .groupBy("id")
        .agg(
            F.min(age).alias("entry"),
            F.min(F.when(F.col("stars") > popular_stars, age)).alias("passed_at"),
            F.max(age).alias("last_seen"),
        )
        .withColumn("exit", F.coalesce("passed_at", "last_seen"))
        .filter(F.col("exit") > F.col("entry"))
    )
    events = F.array(
        _risk_set_event("entry", joining=1, passes=F.lit(False)),
        _risk_set_event("exit", joining=-1, passes=F.col("passed_at").isNotNull()),
    )
    age_window = Window.orderBy("age_days")
    return (
        risk_intervals.select(F.inline(events))
        .groupBy("age_days")
        .agg(F.sum("joining").alias("joining"), F.count_if("passes").alias("passed"))
        .withColumn("at_risk", F.sum("joining").over(age_window) - F.col("joining"))
        .filter(F.col("passed") > 0)
        .select(
            "age_days",
            "at_risk",
            "passed",
            (
                1 - F.product(1 - F.col("passed") / F.col("at_risk")).over(age_window)
            ).alias("share_passed"),
        )
    )


def _risk_set_event(age_col: str, joining: int, passes: Column) -> Column:
    return F.struct(
        F.col(age_col).alias("age_days"),
        F.lit(joining).alias("joining"),
        passes.alias("passes"),
    )


def _load_readings_with_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_age(
        get_daily_readings(SIGHTINGS.read(spark, data_dir)),
        CATALOG.read(spark, data_dir),
    )


@job
def cohort_star_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare star growth in a repository's first 30 days across weekly creation cohorts."""
    return compute_cohort_curves(_load_readings_with_age(spark, data_dir))


@job
def days_to_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of repositories that have exceeded 500 stars by each age."""
    return estimate_popular_share_by_age(_load_readings_with_age(spark, data_dir))
