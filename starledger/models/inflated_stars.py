"""Anomaly detection for repositories whose stars may have been purchased.

The model is unsupervised. It finds each repository's peak burst of stars and compares it with the
bursts of a peer group of similar age and size. Organic growth is also bursty, so an outlier is
flagged as `suspicious` only with a second signal: the hosting platform removed the stars, or the
expected forks did not follow.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.defaults import LAST_DAY
from starledger.functions.times import utc_date
from starledger.jobs import job
from starledger.operators.readings import daily_window, get_daily_readings
from starledger.operators.search import search_catalog
from starledger.sources.scratch import materialize
from starledger.sources.tables import CATALOG, SIGHTINGS

# Peer group size at which the group's statistics and the prior have equal weight.
PEER_PRIOR_WEIGHT = 20
# Prior for a repository's fork rate: one fork per this many stars.
STARS_PER_FORK = 20
# Additive smoothing for ratios, so that small star or fork counts do not produce a strong signal.
NOISE = 5.0
# Lower bound on the spread within a peer group, as a log ratio of growth rates.
MIN_SPREAD = 0.25
# Minimum robust z-score for an outlier burst, and minimum strength for a supporting signal.
OUTLIER_THRESHOLD = 3.5
STRONG_SIGNAL_THRESHOLD = 0.5

_IQR_PER_STDDEV = 1.349


def find_peak_bursts(readings: DataFrame) -> DataFrame:
    """Find each repository's interval between readings with the highest star growth rate.

    Gains are measured against the running maximum, so recovery from a stale reading is not counted.
    `usual_pace` is the median rate over the remaining intervals, or null if `other_steps` is 0.
    """
    preceding_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    intervals = (
        readings.withColumns(
            {
                "stars_before": F.max("stars").over(preceding_window),
                "forks_before": F.max("forks").over(preceding_window),
                "days": F.datediff(
                    "poll_date", F.lag("poll_date").over(daily_window())
                ),
                # Take the higher of two consecutive readings, since a single low one may be stale.
                "settled": F.greatest("stars", F.lag("stars").over(daily_window())),
            }
        )
        .filter(F.col("days").isNotNull())
        .withColumn(
            "gain", F.greatest(F.col("stars") - F.col("stars_before"), F.lit(0))
        )
        .withColumn("pace", F.col("gain") / F.col("days"))
    )
    interval = F.struct(
        "pace", "poll_date", "gain", "stars_before", "forks", "forks_before"
    )
    repo_stats = intervals.groupBy("id").agg(
        F.max(interval).alias("burst"),
        (F.count("*") - 1).cast("int").alias("other_steps"),
        F.sort_array(F.collect_list("pace")).alias("paces"),
        F.max_by("settled", "poll_date").alias("last_stars"),
    )
    median_index = F.when(
        F.col("other_steps") > 0, F.shiftright(F.col("other_steps") - 1, 1)
    )
    median_rate = F.get("paces", median_index).alias("usual_pace")
    return repo_stats.select("id", "burst.*", "other_steps", median_rate, "last_stars")


def score_inflation(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the peak burst, inflation signals and `score` for each repository in `sightings`.

    `burst_deviations` is the burst's robust z-score within its peer group. `lost_share` is the
    fraction of its stars since removed, and `fork_shortfall` the fraction of expected forks that
    are missing. `score` is in [0, 1] and increases with the z-score and the stronger signal.

    The catalogue is treated as a reading on the day after the last poll. For a repository that
    still has fewer than two readings, `assessed` is false, the score is 0 and the metrics are null.
    """
    last_polls = sightings.groupBy("id").agg(utc_date(F.max("polled_at")).alias("day"))
    polled_repos = materialize(last_polls, "sighted")
    snapshot = catalog.join(polled_repos, "id", "semi").select(
        "id",
        F.date_add(polled_repos.agg(F.max("day")).scalar(), 1).alias("poll_date"),
        F.col("stargazers_count").alias("stars"),
        F.col("forks_count").alias("forks"),
    )
    readings = get_daily_readings(sightings, "forks").unionByName(
        snapshot.filter(F.col("stars") >= 0)
    )
    signals = materialize(
        _compute_inflation_signals(find_peak_bursts(readings), catalog), "bursts"
    )

    anomaly_score = 1 / (1 + F.exp(OUTLIER_THRESHOLD - F.col("burst_deviations")))
    max_signal = F.greatest("lost_share", "fork_shortfall")
    is_assessed = F.col("burst_deviations").isNotNull()
    is_outlier = F.col("burst_deviations") >= OUTLIER_THRESHOLD
    return polled_repos.join(_with_deviations(signals), "id", "left").select(
        "id",
        "burst_date",
        "burst_stars",
        "burst_deviations",
        "lost_share",
        "fork_shortfall",
        F.zeroifnull(anomaly_score * (1 + 3 * max_signal) / 4).alias("score"),
        (is_assessed & is_outlier & (max_signal >= STRONG_SIGNAL_THRESHOLD)).alias(
            "suspicious"
        ),
        is_assessed.alias("assessed"),
    )


def drop_suspicious_repos(repos: DataFrame, scores: DataFrame) -> DataFrame:
    """Remove repositories flagged as suspicious from the search input."""
    return repos.join(scores.filter("suspicious"), "id", "anti")


def _compute_inflation_signals(bursts: DataFrame, catalog: DataFrame) -> DataFrame:
    metadata = catalog.select(
        "id", utc_date("created_at").alias("created"), "stargazers_count"
    )
    lost_stars = (
        F.col("stars_before")
        + F.col("gain")
        - F.coalesce("stargazers_count", "last_stars")
    )
    fork_rate = (F.col("forks_before") + 1.0) / (
        F.col("stars_before") + float(STARS_PER_FORK)
    )
    expected_forks = fork_rate * F.col("gain")
    new_forks = F.when(F.col("forks") >= 0, F.col("forks") - F.col("forks_before"))
    return bursts.join(metadata, "id", "left").select(
        *("id", "pace", "usual_pace", "other_steps"),
        F.col("poll_date").alias("burst_date"),
        F.col("gain").alias("burst_stars"),
        _smoothed_ratio(lost_stars, F.col("gain")).alias("lost_share"),
        _smoothed_ratio(expected_forks - new_forks, expected_forks).alias(
            "fork_shortfall"
        ),
        _order_of_magnitude(F.datediff("poll_date", "created")).alias("age_class"),
        _order_of_magnitude(F.col("stars_before")).alias("size_class"),
    )


def _with_deviations(signals: DataFrame) -> DataFrame:
    """Add the robust z-score, relative to peers, of the log ratio of burst to baseline rate."""
    # The peer median is weighted as one extra interval, so it only matters for short histories.
    num_intervals = F.col("other_steps")
    baseline = (num_intervals * F.zeroifnull("usual_pace") + F.col("middle")) / (
        num_intervals + 1
    )
    log_ratio = F.log((F.col("pace") + NOISE) / (baseline + NOISE))
    burst_ratios = _with_peer_quartiles(signals, "usual_pace").withColumn(
        "sharpness", log_ratio
    )
    with_quartiles = _with_peer_quartiles(
        materialize(burst_ratios, "sharpness"), "sharpness"
    )
    robust_stddev = (F.col("high") - F.col("low")) / _IQR_PER_STDDEV
    z_score = (F.col("sharpness") - F.col("middle")) / F.greatest(
        robust_stddev, F.lit(MIN_SPREAD)
    )
    return with_quartiles.withColumn("burst_deviations", z_score)


def _with_peer_quartiles(df: DataFrame, metric_col: str) -> DataFrame:
    """Set `low`, `middle` and `high` to the peer group's quartiles of `metric_col`.

    Group quartiles are shrunk towards the global ones, and those towards 0, based on sample size.
    """
    quartiles = F.percentile_approx(metric_col, [0.25, 0.5, 0.75], 1_000).alias(
        "quartiles"
    )
    weight = (F.count(metric_col) / (F.count(metric_col) + PEER_PRIOR_WEIGHT)).alias(
        "trust"
    )
    stats = F.struct(quartiles, weight)
    group_cols = ["age_class", "size_class"]
    # Safe to broadcast: groups are order-of-magnitude buckets, so there are a few hundred at most.
    peer_stats = F.broadcast(df.groupBy(*group_cols).agg(stats.alias("peers")))
    with_stats = df.join(peer_stats, group_cols).withColumn(
        "everyone", df.agg(stats).scalar()
    )

    def shrink_quartile(index: int) -> Column:
        estimate = F.lit(0.0)
        for level in (F.col("everyone"), F.col("peers")):
            quartile = F.zeroifnull(level["quartiles"][index])
            estimate = level["trust"] * quartile + (1 - level["trust"]) * estimate
        return estimate

    estimates = {
        name: shrink_quartile(i) for i, name in enumerate(("low", "middle", "high"))
    }
    return with_stats.withColumns(estimates).drop("everyone", "peers")


def _smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a ratio smoothed for small counts and clamped to [0, 1]; 0 if either input is null."""
    return F.least(
        F.greatest(numerator / (F.abs(denominator) + NOISE), F.lit(0.0)), F.lit(1.0)
    )


def _order_of_magnitude(count: Column) -> Column:
    """Return the order of magnitude of a count, or -1 if it is unknown."""
    return F.coalesce(F.floor(F.log10(count + 1.0)), F.lit(-1))


@job
def detect_inflated_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories for star inflation, to exclude suspicious ones from the trending list."""
    return score_inflation(
        SIGHTINGS.read(spark, data_dir), CATALOG.read(spark, data_dir)
    )


@job
def vetted_trending_repos(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_DAY
) -> DataFrame:
    """List the ten most-starred new repositories, excluding those suspected of star inflation.

    `assessed` is false for a listed repository that has too few readings to be scored.
    """
    catalog = CATALOG.read(spark, data_dir)
    scores = materialize(
        score_inflation(SIGHTINGS.read(spark, data_dir), catalog), "scores"
    )
    trending = search_catalog(drop_suspicious_repos(catalog, scores), as_of)
    with_assessed = trending.join(scores.select("id", "assessed"), "id", "left")
    return with_assessed.fillna({"assessed": False}).orderBy("place")
