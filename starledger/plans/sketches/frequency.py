"""Approximate star percentiles and heavy hitters by message count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.jobs import job
from starledger.operators.aggregates import merge_group
from starledger.operators.messages import decode
from starledger.sources.tables import CATALOG, MESSAGES


def estimate_star_percentiles(
    catalog: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return observed star counts within `rank_error` of each percentile's rank, per language."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        "stargazers_count", quantiles, math.ceil(1 / rank_error)
    )
    summaries = catalog.groupBy("language").agg(
        F.count("*").alias("repos"), estimates.alias("stars")
    )
    percentile_pairs = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "stars")
    return summaries.select("language", "repos", F.inline(percentile_pairs)).select(
        "language", "pct", "repos", "stars"
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every id with at least `min_share` of the messages, and none with under half that.

    A frequent-items sketch has an error of at most `3.5 / sketch_size` of the total. It is sized
    to keep that below `min_share / 4`, and the filter threshold is `0.75 * min_share`.
    """
    sketch_size = F.lit(math.ceil(16 / min_share))
    max_candidates = F.lit(math.ceil(2 / min_share))
    merged_sketch = (
        decode(messages, ["id"])
        .filter(F.col("id").isNotNull())
        .select("id", merge_group())
        .groupBy("merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("id"), sketch_size).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        # Spark cannot combine zero sketches. Group by a constant so empty input yields no groups.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    candidates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_candidates
    )
    return merged_sketch.select(
        F.inline(candidates).alias("id", "messages"), "total"
    ).filter(F.col("messages") >= 0.75 * min_share * F.col("total"))


@job
def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate star percentiles per language, to help choose search thresholds."""
    return estimate_star_percentiles(CATALOG.read(spark, data_dir))


@job
def approx_heavy_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent repositories in the log without counting each one exactly."""
    return find_heavy_hitters(MESSAGES.read(spark, data_dir))
