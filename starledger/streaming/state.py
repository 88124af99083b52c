"""Helpers for reading and updating the journal-backed state of streaming jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.joins import split_by_bitmap_filter
from starledger.operators.latest import latest_per_key
from starledger.sources.journal import Journal

OUT_OF_ORDER_ERROR = (
    "The log is not in seq order: a batch holds messages from before an earlier batch"
)
# Maximum number of batch ids to collect to the driver for predicate pushdown.
MAX_COLLECTED_IDS = 1_000


def build_day_filter(rows: DataFrame, margin: int = 0) -> Column:
    """Build a pushdown predicate matching each `day` in `rows`, plus or minus `margin` days.

    The distinct days are collected to the driver; the date range bounds their number.
    """
    days = [row.day for row in rows.select("day").distinct().collect()]
    offsets = [timedelta(offset) for offset in range(-margin, margin + 1)]
    return F.col("day").isin(
        sorted({day + offset for day in days for offset in offsets})
    )


def clustered_by_day(rows: DataFrame) -> DataFrame:
    """Sort each partition by `day` to enable data skipping with Parquet statistics."""
    return rows.sortWithinPartitions("day")


def clustered_by_id(rows: DataFrame) -> DataFrame:
    """Sort each partition by `id` to enable data skipping with Parquet statistics."""
    return rows.sortWithinPartitions("id")


def latest_by_id(rows: DataFrame) -> DataFrame:
    """Return the row with the highest `seq` per id, clustered by id for storage as state."""
    return clustered_by_id(latest_per_key(rows))


def split_by_ids(state: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `state` into rows whose id is in `batch` and unmatched rows, which are not shuffled.

    For a small batch, only Parquet pages that may contain its ids are read. A larger batch touches
    most pages anyway, so a bitmap of its ids pre-filters the rows within their partitions.
    """
    if not state.inputFiles():
        return state.join(batch, "id", "semi"), state.join(batch, "id", "anti")
    ids = batch.select("id").distinct()
    collected_ids = [row.id for row in ids.take(MAX_COLLECTED_IDS + 1)]
    if len(collected_ids) <= MAX_COLLECTED_IDS:
        is_in_batch = F.col("id").isin(collected_ids)
        return state.filter(is_in_batch), state.filter(~is_in_batch)
    candidates, unmatched = split_by_bitmap_filter(state, ids, ["id"])
    return candidates.join(ids, "id", "semi"), unmatched.unionByName(
        candidates.join(ids, "id", "anti")
    )


def checked_last_seq(
    last_seq: int | None, first: str = "seq", last: str = "seq"
) -> Column:
    """Build an aggregate for the new `seq` high-water mark; it fails if any seq <= `last_seq`."""
    order_check = F.when(F.min(first) <= last_seq, F.raise_error(OUT_OF_ORDER_ERROR))
    return order_check.otherwise(F.greatest(F.max(last), F.lit(last_seq))).alias("seq")


def get_prior_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the `state` rows for the ids in `batch`, for jobs that require `seq` order.

    If the batch is out of order for any id, the job fails rather than emitting incorrect events.
    """
    first_seqs = batch.groupBy("id").agg(F.min("seq").alias("_first_seq"))
    order_check = F.when(
        F.col("seq") >= F.col("_first_seq"), F.raise_error(OUT_OF_ORDER_ERROR)
    )
    matched_state = split_by_ids(state, batch)[0].join(first_seqs, "id")
    return matched_state.withColumn("seq", order_check.otherwise(F.col("seq"))).drop(
        "_first_seq"
    )


def filter_unseen_rows(
    rows: DataFrame, keys: Sequence[str], seen: Journal, batch_id: int
) -> DataFrame:
    """Drop rows that earlier batches recorded in `seen`. Rows must be unique by `day` and `keys`."""
    if not seen.has_batches(before=batch_id):
        return rows
    keys = ["day", *keys]
    # Semi join first so a small batch can be broadcast. An anti join alone shuffles all of `seen`.
    duplicates = (
        seen.read(before=batch_id)
        .filter(build_day_filter(rows))
        .join(rows, keys, "semi")
    )
    return rows.join(duplicates, keys, "anti")


def revision(old: DataFrame, new: DataFrame) -> DataFrame:
    """Encode an update as append-only changelog rows: retract `old` (-1) and insert `new` (+1)."""
    return old.withColumn("sign", F.lit(-1)).unionByName(
        new.withColumn("sign", F.lit(1))
    )


def net_revisions(signed: DataFrame) -> DataFrame:
    """Compact a changelog by canceling out insertions and retractions of the same row."""
    columns = [name for name in signed.columns if name != "sign"]
    net_changes = signed.groupBy(*columns).agg(F.sum("sign").cast("int").alias("sign"))
    return net_changes.filter(F.col("sign") != 0)


def resolve_revisions(revisions: DataFrame) -> DataFrame:
    """Reconstruct the current table from its revisions. This shuffles, so filter them first."""
    return net_revisions(revisions).drop("sign")
