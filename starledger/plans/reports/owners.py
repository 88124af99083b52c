"""Reports by owner, the part of a repository's name before the slash."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.records import has_owner, has_usable_language, owner
from starledger.jobs import job
from starledger.operators.ranking import rank_key
from starledger.sources.tables import STORED_REPOS


def summarise_owners(repos: DataFrame) -> DataFrame:
    """Aggregate repository count, stars, languages and top repository per owner in two stages."""
    language = F.when(has_usable_language(), F.col("language"))
    language_stats = (
        repos.filter(has_owner())
        .groupBy(owner().alias("owner"), language.alias("language"))
        .agg(
            F.count("*").alias("repos"),
            F.sum("stars").alias("stars"),
            F.min(F.struct(*rank_key("stars"))).alias("best"),
        )
    )
    language_sort_key = F.when(
        F.col("language").isNotNull(), F.struct(-F.col("repos"), "language")
    )
    return language_stats.groupBy("owner").agg(
        F.sum("repos").alias("repo_count"),
        F.zeroifnull(F.sum("stars")).alias("total_stars"),
        F.count("language").alias("languages"),
        F.min(language_sort_key)["language"].alias("main_language"),
        F.min("best")["id"].alias("top_repo_id"),
    )


def compute_language_cooccurrence(repos: DataFrame) -> DataFrame:
    """Compute the shared owner count and Jaccard similarity for each language pair.

    Owners with the same language set are first aggregated into one weighted row. Pairs are
    generated only within these distinct sets, so the pair count depends on the languages rather
    than on repositories per owner. Self-pairs provide each language's total owner count.
    """
    language_sets = (
        repos.filter(has_owner() & has_usable_language())
        .groupBy(owner().alias("owner"))
        .agg(F.sort_array(F.collect_set("language")).alias("languages"))
        .groupBy("languages")
        .agg(F.count("*").alias("owners"))
    )
    remaining_languages = F.slice("languages", F.col("index") + 1, F.size("languages"))
    pairs = (
        language_sets.select(
            "*", F.posexplode("languages").alias("index", "language_a")
        )
        .select(
            "owners", "language_a", F.explode(remaining_languages).alias("language_b")
        )
        .groupBy("language_a", "language_b")
        .agg(F.sum("owners").alias("owners"))
    )
    is_self_pair = F.col("language_a") == F.col("language_b")
    owner_count_a, owner_count_b = (
        F.max(F.when(is_self_pair, F.col("owners"))).over(
            Window.partitionBy(language_col)
        )
        for language_col in ("language_a", "language_b")
    )
    jaccard = F.col("owners") / (owner_count_a + owner_count_b - F.col("owners"))
    return pairs.withColumn("overlap", jaccard).filter(~is_self_pair)


@job
def owner_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each owner's stored repository count, stars, primary language and top repository."""
    return summarise_owners(STORED_REPOS.read(spark, data_dir))


@job
def language_pairs_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find language pairs used by the same owners."""
    return compute_language_cooccurrence(STORED_REPOS.read(spark, data_dir))
