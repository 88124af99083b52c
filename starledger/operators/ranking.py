"""Rankings by an integer metric: descending, nulls last, ties broken by ascending `id`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.sequences import (
    SegmentedWindowFunction,
    with_running_columns,
    sum_before,
)
from starledger.sources.scratch import materialize


def ranking_order(metric: str) -> list[Column]:
    """Return the sort expressions for ranking by `metric`."""
    return [F.desc_nulls_last(metric), F.asc("id")]


def rank_key(metric: str) -> list[Column]:
    """Return an ascending sort key matching `ranking_order`. Unlike `-x`, `~x` cannot overflow."""
    return [F.isnull(metric), F.bitwise_not(metric), F.col("id")]


def rank_all(
    df: DataFrame,
    metric: str,
    group_cols: Sequence[str] = (),
    **running_cols: SegmentedWindowFunction
) -> DataFrame:
    """Add `place`, the 1-based rank within each group, without sorting a group in a single task.

    Any additional `running_cols` are computed over the same ordering.
    """
    ranked = with_running_columns(
        df, group_cols, rank_key(metric), place=sum_before(F.lit(1)), **running_cols
    )
    return ranked.withColumn("place", F.col("place") + 1)


def top_k(
    df: DataFrame, metric: str, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group, or overall if ungrouped, with their rank in `place`.

    For a small `k`, Spark keeps only `k` rows per group in each task before the shuffle. Above the
    window group limit threshold it would send whole groups to single tasks, so `rank_all` is used.
    """
    if k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*group_cols).orderBy(*ranking_order(metric))
        candidates = (
            df if group_cols else df.orderBy(*ranking_order(metric)).limit(max(k, 0))
        )
        ranked = candidates.withColumn("place", F.row_number().over(window))
    else:
        ranked = rank_all(materialize(df, "contenders"), metric, group_cols)
    return ranked.filter(F.col("place") <= k).withColumn(
        "place", F.col("place").cast("int")
    )


def language_order() -> list[Column]:
    """Return the language report sort order: `repo_count` descending, then name, nulls last."""
    return [F.desc("repo_count"), F.asc_nulls_last("language")]


def rank_languages(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add the rank `place` to counts already aggregated to one row per group and language."""
    window = Window.partitionBy(*group_cols).orderBy(*language_order())
    return counts.withColumn("place", F.row_number().over(window))
