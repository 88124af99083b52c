"""Analyze repository migrations between primary languages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.records import has_usable_language
from starledger.jobs import job
from starledger.operators.random_walk import compute_pagerank
from starledger.plans.history.changes import detect_field_changes
from starledger.sources.scratch import materialize
from starledger.sources.tables import CATALOG, SIGHTINGS, STORED_REPOS


def count_migrations(sightings: DataFrame) -> DataFrame:
    """Count migrations, distinct repositories and retained repositories per language pair."""
    repo_migrations = (
        detect_field_changes(sightings.filter(has_usable_language()), "language")
        .groupBy(
            "id", F.col("old").alias("from_language"), F.col("new").alias("to_language")
        )
        .agg(
            F.count("*").alias("moves"),
            F.max(F.struct("polled_at", "seq")).alias("last_taken"),
        )
    )
    final_language = F.max_by("to_language", "last_taken").over(
        Window.partitionBy("id")
    )
    return (
        repo_migrations.withColumn("stayed", F.col("to_language") == final_language)
        .groupBy("from_language", "to_language")
        .agg(
            F.sum("moves").alias("moves"),
            F.count("*").alias("repos"),
            F.count_if("stayed").alias("stayed"),
        )
    )


def compute_language_pagerank(old_repos: DataFrame, new_repos: DataFrame) -> DataFrame:
    """Compute PageRank on the graph of language migrations between two repository snapshots."""
    before = old_repos.filter(has_usable_language()).select(
        "id", F.col("language").alias("source")
    )
    after = new_repos.filter(has_usable_language()).select(
        "id", F.col("language").alias("target")
    )
    migrations = before.join(after, "id").filter(F.col("source") != F.col("target"))
    edges = materialize(
        migrations.groupBy("source", "target").agg(F.count("*").alias("weight")),
        "language-moves",
    )
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "language")
    degrees = endpoints.groupBy("language").agg(
        F.zeroifnull(F.sum(F.when(F.col("end") == "target", F.col("weight")))).alias(
            "moves_in"
        ),
        F.zeroifnull(F.sum(F.when(F.col("end") == "source", F.col("weight")))).alias(
            "moves_out"
        ),
    )
    return degrees.join(
        compute_pagerank(edges).withColumnRenamed("node", "language"), "language"
    )


@job
def language_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repository migrations from one primary language to another."""
    return count_migrations(SIGHTINGS.read(spark, data_dir))


@job
def language_pull_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score languages with PageRank to capture both direct and indirect migrations."""
    return compute_language_pagerank(
        STORED_REPOS.read(spark, data_dir), CATALOG.read(spark, data_dir)
    )
