"""Deduplication to the latest row per key, matching primary-key upsert semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("id",),
    order: Sequence[Column | str] = ("seq",),
) -> DataFrame:
    """Return the full row with the greatest `order` value for each key; nulls sort lowest.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)
