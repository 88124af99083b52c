"""Entity resolution for repository ids that have used the same name at any time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.jobs import job
from starledger.operators.components import connected_components
from starledger.operators.joins import lookup
from starledger.sources.scratch import materialize
from starledger.sources.tables import SIGHTINGS, STORED_REPOS


def group_by_shared_names(records: DataFrame) -> DataFrame:
    """Assign each id in `records` to a group of ids linked by shared names, with the group size.

    Each id is linked only to the smallest id with the same name, so the edge count per name is
    linear rather than quadratic. Only the few ids that share a name are included in the graph.
    """
    id_name_pairs = materialize(records.select("id", "name").distinct(), "names")
    valid_pairs = id_name_pairs.filter(F.col("name") != "")
    name_stats = valid_pairs.groupBy("name").agg(
        F.min("id").alias("first_id"), F.count("*").alias("bearers")
    )
    edges = lookup(
        valid_pairs, name_stats.filter(F.col("bearers") > 1), ["name"], spread_by="id"
    )
    components = connected_components(
        edges.select("id", "first_id").toDF("node", "other")
    )

    # Attribute each name to its smallest id only, so that it is counted once per group.
    attributed_names = name_stats.select(
        F.col("first_id").alias("id"), F.lit(1).alias("names")
    )
    id_attributes = (
        id_name_pairs.select("id")
        .unionByName(attributed_names, allowMissingColumns=True)
        .unionByName(
            components.withColumnRenamed("node", "id"), allowMissingColumns=True
        )
    )
    members = materialize(
        id_attributes.groupBy("id").agg(
            F.count("names").alias("names"), F.max("component").alias("component")
        ),
        "members",
    )
    linked = members.filter(F.col("component").isNotNull())
    groups = linked.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("names").alias("group_names"),
    )
    singletons = members.filter(F.col("component").isNull()).select(
        "id",
        F.col("id").alias("group_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.col("names").alias("group_names"),
    )
    grouped = lookup(linked, groups, ["component"], spread_by="id")
    return singletons.unionByName(grouped.select(*singletons.columns))


@job
def repo_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that are linked, directly or transitively, through reused names."""
    polled = SIGHTINGS.read(spark, data_dir).select("id", "name")
    stored = STORED_REPOS.read(spark, data_dir).select("id", "name")
    return group_by_shared_names(polled.unionByName(stored))
