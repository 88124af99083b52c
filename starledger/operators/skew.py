"""Detect hot keys and divide their rows into task-sized splits.

Both steps use a small sample, like Spark's own range partitioning. The sample only affects how
work is distributed. Every row is processed, and results do not depend on which rows were sampled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.session import get_shuffle_partitions

SAMPLES_PER_PARTITION = 128
# Splits are hash-partitioned, so aim for four per partition to smooth out uneven assignment.
SAMPLES_PER_SPLIT = 32
# Caps the sample size, and so the data collected and broadcast: one small entry per split.
MAX_PARTITIONS = 20_000


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Return a sample sized by the number of shuffle partitions rather than the size of `df`.

    This costs two passes, so call it on a scan, before any decoding or shuffle.
    """
    sample_size = SAMPLES_PER_PARTITION * min(
        get_shuffle_partitions(df.sparkSession), MAX_PARTITIONS
    )
    return df.sample(fraction=min(1.0, sample_size / max(df.count(), 1)), seed=0)


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need splitting and their split count `_pieces`, with a broadcast hint.

    The keys are collected once, so all consumers and retried tasks see the same set.
    """
    split_counts = sample.groupBy(*keys).agg(
        F.ceil(F.count("*") / SAMPLES_PER_SPLIT).alias("_pieces")
    )
    hot_keys = split_counts.filter(F.col("_pieces") > 1).toArrow()
    return F.broadcast(sample.sparkSession.createDataFrame(hot_keys))


class HotKeySegments:
    """Splits the rows of each hot key into segments: contiguous ranges of `order`.

    Each boundary falls right after a sampled row. Without keys, all rows are split as one sequence.
    """

    def __init__(
        self, sample: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        self._keys = keys
        self.position = F.struct(*order)
        step = SAMPLES_PER_SPLIT if keys else SAMPLES_PER_PARTITION
        sorted_positions = F.sort_array(F.collect_set(self.position))
        boundaries = (
            sample.groupBy(*keys)
            .agg(
                F.filter(
                    sorted_positions, lambda _, index: (index + 1) % step == 0
                ).alias("_cuts")
            )
            .filter(F.size("_cuts") > 0)
            .toArrow()
        )
        segment_counts = pc.list_value_length(boundaries["_cuts"]).to_numpy() + 1
        offsets = pa.array(np.cumsum(segment_counts) - segment_counts, pa.int32())
        self.count = max(1, int(segment_counts.sum()))
        self._most_cuts = int(segment_counts.max(initial=1)) - 1
        self._hot = sample.sparkSession.createDataFrame(
            boundaries.append_column("_first", offsets)
        )

    def place(self, df: DataFrame, *, hot_only: bool = False) -> DataFrame:
        """Add the segment id `_stretch`, and `_at_cut`, which flags the last row before a boundary.

        Segments are numbered from 0 across all hot keys. Rows of other keys get a null segment id.
        """
        segmented = self._with_cuts(df, "inner" if hot_only else "left")
        segmented = segmented.withColumns(
            {"_position": self.position, "_passed": F.lit(0)}
        )
        # Binary search for the number of boundaries before each row. Each step is a single-row
        # generator, because Catalyst would inline a chain of projections, tripling it at each step.
        for bit in reversed(range(self._most_cuts.bit_length())):
            probe = F.col("_passed") + (1 << bit)
            is_past_boundary = F.get("_cuts", probe - 1) < F.col("_position")
            boundaries_before = F.when(is_past_boundary, probe).otherwise(
                F.col("_passed")
            )
            segmented = segmented.withColumn(
                "_passed", F.explode(F.array(boundaries_before))
            )
        return segmented.select(
            *df.columns,
            (F.col("_first") + F.col("_passed")).alias("_stretch"),
            F.get("_cuts", "_passed").eqNullSafe(F.col("_position")).alias("_at_cut"),
        )

    def _with_cuts(self, df: DataFrame, how: str) -> DataFrame:
        hot_keys = self._hot
        if not self._keys:
            return df.withColumns(
                {"_cuts": hot_keys.select("_cuts").scalar(), "_first": F.lit(0)}
            )
        join_condition = [df[key].eqNullSafe(hot_keys[key]) for key in self._keys]
        return df.join(F.broadcast(hot_keys), join_condition, how).drop(
            *(hot_keys[key] for key in self._keys)
        )
