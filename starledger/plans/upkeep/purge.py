"""Purge repositories that were deleted on the code host from every store that contains them."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.jobs import job
from starledger.operators.joins import lookup, split_by_bitmap_filter
from starledger.operators.messages import decode
from starledger.sources.journal import Journal
from starledger.sources.scratch import materialize, new_scratch_path
from starledger.sources.tables import CATALOG, MESSAGES, SIGHTINGS, STORED_REPOS


def purge(
    source_df: DataFrame,
    catalog_df: DataFrame,
    folder: str,
    with_id: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Copy `source_df` to `folder`, dropping ids missing from `catalog_df` and keeping null ids.

    Returns `id`, `rows_before` and `rows_after`, the latter counted from the written copy. Later
    calls purge that copy, and skip the write if no more ids were deleted. `with_id` derives the
    `id` column for sources that lack one.
    """
    journal = Journal(source_df.sparkSession, folder, source_df.schema)
    last_batch_id = journal.last_batch()
    df = with_id(source_df if last_batch_id is None else journal.read())
    before_df = materialize(
        df.groupBy("id").agg(F.count("*").alias("rows_before")), "before"
    )
    deleted_ids_df = materialize(
        before_df.filter("id IS NOT NULL").join(catalog_df, "id", "anti"), "gone"
    )
    if last_batch_id is None or not deleted_ids_df.isEmpty():
        journal.replace(
            0 if last_batch_id is None else last_batch_id + 1,
            _exclude_purged_ids(df, deleted_ids_df).select(*source_df.columns),
        )

    after_df = with_id(journal.read()).select("id", F.lit(1).alias("rows_after"))
    combined_df = before_df.unionByName(after_df, allowMissingColumns=True)
    count_exprs = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    )
    return combined_df.groupBy("id").agg(*count_exprs)


def _exclude_purged_ids(df: DataFrame, deleted_ids_df: DataFrame) -> DataFrame:
    candidates_df, unmatched_df = split_by_bitmap_filter(df, deleted_ids_df, ["id"])
    spread_by = "seq" if "seq" in df.columns else "id"
    joined_df = lookup(
        candidates_df, deleted_ids_df, ["id"], spread_by=spread_by, how="left"
    )
    return unmatched_df.unionByName(
        joined_df.filter("rows_before IS NULL").drop("rows_before")
    )


@job
def purge_deleted_repos(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Purge deleted repositories from copies of the table, history and log; return row counts."""
    folder = folder or new_scratch_path(spark, "purged")
    catalog_df = CATALOG.read(spark, data_dir)
    counts_by_store = {
        "table": purge(
            STORED_REPOS.read(spark, data_dir), catalog_df, f"{folder}/table"
        ),
        "history": purge(
            SIGHTINGS.read(spark, data_dir), catalog_df, f"{folder}/history"
        ),
        "log": purge(
            MESSAGES.read(spark, data_dir),
            catalog_df,
            f"{folder}/log",
            with_id=lambda messages_df: decode(messages_df, ["id"]),
        ),
    }
    labeled_dfs = (
        df.select(F.lit(name).alias("store"), "*")
        for name, df in counts_by_store.items()
    )
    return functools.reduce(DataFrame.union, labeled_dfs)
