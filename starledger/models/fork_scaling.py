"""Power-law regression of forks on stars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.records import has_usable_language
from starledger.jobs import job
from starledger.sources.tables import STORED_REPOS


def fit_power_laws(repos: DataFrame, min_repos: int = 10) -> DataFrame:
    """Fit a least-squares regression of `ln(1 + forks)` on `ln(1 + stars)` for each language.

    All languages are fitted in a single aggregation of mergeable moments. Languages with too few
    repositories, or with zero variance in either variable, have no meaningful fit and are omitted.
    """
    valid_repos = repos.filter(
        has_usable_language() & (F.col("stars") >= 0) & (F.col("forks") >= 0)
    )
    points = valid_repos.select(
        "language", F.log1p("stars").alias("x"), F.log1p("forks").alias("y")
    )
    fits = points.groupBy("language").agg(
        F.count("*").alias("repos"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r_squared"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )
    return fits.filter(F.col("varies") & (F.col("repos") >= min_repos)).drop("varies")


@job
def fit_forks_to_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how forks scale with stars for each stored language."""
    return fit_power_laws(STORED_REPOS.read(spark, data_dir))
