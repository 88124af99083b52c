"""K-means clustering of repositories by the shape of their star curve."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.defaults import FIRST_DAY, LAST_DAY
from starledger.jobs import job
from starledger.operators.readings import get_daily_readings
from starledger.sources.scratch import materialize
from starledger.sources.tables import SIGHTINGS, empty_table

# Centroid distances below this value are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def build_star_curves(
    readings: DataFrame, first_day: date, last_day: date, min_readings: int = 14
) -> DataFrame:
    """Build a `curve` of daily star counts per repository, min-max scaled to [0, 1].

    Repositories with fewer than `min_readings` readings or a constant star count are excluded.
    Missing days are forward-filled, and days before the first reading are back-filled.
    """
    num_days = (last_day - first_day).days + 1
    day_offset = F.datediff("poll_date", F.lit(first_day))
    histories = (
        readings.filter(F.col("poll_date").between(first_day, last_day))
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day_offset, "stars"))).alias(
                "by_offset"
            ),
            F.min_by("stars", "poll_date").alias("first"),
            F.min("stars").alias("low"),
            F.max("stars").alias("high"),
        )
        .filter((F.size("by_offset") >= min_readings) & (F.col("low") < F.col("high")))
    )
    forward_filled = F.aggregate(
        F.sequence(F.lit(1), F.lit(num_days - 1)),
        F.array("first"),
        lambda acc, day: F.array_append(
            acc, F.coalesce(F.col("by_offset")[day], F.element_at(acc, -1))
        ),
    )
    min_stars, max_stars = F.col("low"), F.col("high")
    curve = F.transform(
        forward_filled, lambda stars: (stars - min_stars) / (max_stars - min_stars)
    )
    return histories.select("id", curve.alias("curve"))


def cluster_curves(curves: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each repository's `cluster_id` and its `distance` to the cluster centroid."""
    curves = materialize(curves, "curves").withColumn(
        "features", array_to_vector(F.col("curve"))
    )
    if curves.isEmpty():
        return empty_table(
            curves.sparkSession, "id BIGINT, cluster_id INT, distance DOUBLE"
        )
    k_means = KMeans(
        k=num_clusters, seed=1, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    )
    assignments = k_means.fit(curves).transform(curves)
    distances, used_cluster_ids = _with_centroid_distance(assignments)
    # K-means can leave a cluster empty when few curves differ. Reseed it with the farthest curve.
    for empty_cluster_id in sorted(set(range(num_clusters)) - used_cluster_ids):
        farthest = distances.orderBy(F.desc("distance"), "id").first()
        if farthest.distance < _ROUNDING_TOLERANCE:
            break
        new_id = F.when(F.col("curve") == F.lit(farthest.curve), empty_cluster_id)
        assignments = assignments.withColumn(
            "cluster_id", new_id.otherwise(F.col("cluster_id"))
        )
        distances, _ = _with_centroid_distance(assignments)
    return distances.select("id", "cluster_id", "distance")


def _with_centroid_distance(assignments: DataFrame) -> tuple[DataFrame, set[int]]:
    """Add each curve's Euclidean distance to its centroid; also return non-empty cluster ids."""
    mean = vector_to_array(Summarizer.mean(F.col("features")))
    means = dict(assignments.groupBy("cluster_id").agg(mean).collect())
    centroid = F.coalesce(
        *(F.when(F.col("cluster_id") == key, F.lit(means[key])) for key in means)
    )
    squared_diffs = F.zip_with("curve", centroid, lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.withColumn("distance", distance), set(means)


@job
def cluster_growth_shapes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY
) -> DataFrame:
    """Cluster repositories by star curve shape, such as an early burst or late growth."""
    readings = get_daily_readings(SIGHTINGS.read(spark, data_dir))
    return cluster_curves(build_star_curves(readings, first_day, last_day))
