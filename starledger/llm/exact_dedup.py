"""Skew-aware exact deduplication that handles heavily duplicated texts separately.

A Misra-Gries sketch identifies candidate heavy-hitter digests. Their exact counts and canonical
rows are broadcast, so their duplicates are resolved without a shuffle. Only the remaining digests
are shuffled, and none of them is frequent enough to overload a task.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. The row with the smallest `doc_id` is kept (nulls last), and repeated rows are kept only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.texts import collapse_whitespace, text_or_empty
from starledger.session import get_shuffle_partitions
from starledger.sources.scratch import materialize

# A sketch with c counters reports every digest found in more than 7/c of the rows. With 32 counters
# per shuffle partition, a missed digest fills less than a quarter of a partition.
_COUNTERS_PER_PARTITION = 32
# Caps the sketch size and therefore the broadcast: at most this many rows of about 100 bytes each.
MAX_COUNTERS = 1 << 18
# Per-task sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def flag_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Flag each row of `docs` (`doc_id`, `text`) as kept or duplicate.

    Returns `doc_id`, `keep_id` (the id of the group's canonical row), `group_size`, `kept` and
    `text_sha256`. The number of `counters` only affects performance, never the result.
    """
    numbered = docs.select(
        "doc_id", _text_digest(), F.monotonically_increasing_id().alias("number")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "number")
    digests = materialize(numbered, "digests").select(
        "text_sha256", sort_key.alias("rank")
    )
    heavy_hitters = _aggregate_heavy_hitters(digests, counters)

    window = Window.partitionBy("text_sha256")
    infrequent = digests.join(heavy_hitters, "text_sha256", "anti").withColumns(
        {"winner": F.min("rank").over(window), "group_size": F.count("*").over(window)}
    )
    return infrequent.unionByName(digests.join(heavy_hitters, "text_sha256")).select(
        "rank.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.number") == F.col("winner.number")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate `docs`, preserving all columns. Duplicates of heavy hitters are not shuffled."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id")
    hashed_docs = docs.select(
        _text_digest(), sort_key.alias("rank"), F.struct("*").alias("row")
    )
    heavy_hitters = _aggregate_heavy_hitters(
        materialize(hashed_docs.drop("row"), "digests"), counters
    )

    is_candidate = F.isnull("winner") | (F.col("rank") == F.col("winner"))
    candidates = hashed_docs.join(heavy_hitters, "text_sha256", "left").filter(
        is_candidate
    )
    row_number = F.row_number().over(Window.partitionBy("text_sha256").orderBy("rank"))
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to `counters` `text_sha256` values, including all in over 7/`counters` of rows.

    Spark's `approx_top_k` state is the mergeable Misra-Gries sketch of Anderson et al. ("A
    high-performance algorithm for identifying frequent items in data streams", IMC 2017): when it
    runs out of counters, all are decremented by their median and those that reach zero are freed.
    """
    sketches = digests.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(F.expr(f"approx_top_k_accumulate(text_sha256, {counters})").alias("summary"))
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(summary, {counters}), {counters})"
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(top_k_sql).alias("frequent"))
    return merged.select(F.explode("frequent.item").alias("text_sha256"))


def _text_digest() -> Column:
    return F.sha2(collapse_whitespace(text_or_empty()), 256).alias("text_sha256")


def _aggregate_heavy_hitters(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return the exact `winner` and `group_size` of each frequent digest, with a broadcast hint."""
    num_counters = counters or _COUNTERS_PER_PARTITION * get_shuffle_partitions(
        digests.sparkSession
    )
    candidates = F.broadcast(
        find_frequent_digests(digests, min(num_counters, MAX_COUNTERS))
    )
    heavy_hitters = (
        digests.join(candidates, "text_sha256", "semi")
        .groupBy("text_sha256")
        .agg(F.min("rank").alias("winner"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    # The sketch depends on row order, so materialize to give every consumer the same result.
    return F.broadcast(materialize(heavy_hitters, "heavy-digests"))
