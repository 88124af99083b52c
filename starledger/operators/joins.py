"""Skew-aware joins, and bitmap pre-filtering to avoid shuffling unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.skew import sample_for_skew, find_hot_keys
from starledger.session import fits_broadcast

# Maximum number of 64-bit rows in the bitmap that `split_by_bitmap_filter` broadcasts.
_BITMAP_SIZE = 1 << 20


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` with `lookup_df`, which has few rows per key; `how` is "inner" or "left".

    The lookup table is broadcast if it is within the broadcast threshold. Otherwise each side is
    shuffled once: rows with a hot key are salted with a hash of their `spread_by` column, and only
    the lookup rows for hot keys are replicated per salt. If `df` is expensive to compute, pass a
    scan with the same hot keys as `skewed_like` to sample that instead.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    hot_keys = find_hot_keys(
        sample_for_skew(df if skewed_like is None else skewed_like), join_keys
    )
    num_salts = F.coalesce("_pieces", F.lit(1))
    # Null keys never match, so any salt can be used to spread them across partitions.
    has_null = F.coalesce(*(F.when(F.isnull(key), True) for key in join_keys))
    salt = F.when(has_null, F.xxhash64(spread_by)).otherwise(
        F.pmod(F.xxhash64(spread_by), num_salts)
    )
    salted = df.join(hot_keys, join_keys, "left").withColumn("_salt", salt)
    salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = lookup_df.join(hot_keys, join_keys, "left").withColumn("_salt", salts)
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt", "_pieces")


def split_by_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys_df` on `join_keys` and rows that definitely do not.

    Uses a broadcast bitmap of key hashes, so `df` is not shuffled. False positives increase with
    the size of `keys_df`; they add work to the exact join that must follow, but do not change its
    result.
    """
    hashes = keys_df.select(F.xxhash64(*join_keys).alias("hash"))
    bitmap = hashes.groupBy(
        F.pmod(F.shiftright("hash", 6), F.lit(_BITMAP_SIZE)).alias("cell")
    ).agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
    key_hash = F.xxhash64(
        *(df[key].cast(keys_df.schema[key].dataType) for key in join_keys)
    )
    in_cell = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_SIZE)) == bitmap["cell"]
    is_set = in_cell & (
        F.getbit(bitmap["bits"], key_hash.bitwiseAND(63).cast("int")) == 1
    )
    broadcast_bitmap = F.broadcast(bitmap)
    return df.join(broadcast_bitmap, is_set, "semi"), df.join(
        broadcast_bitmap, is_set, "anti"
    )
