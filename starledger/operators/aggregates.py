"""Exact medians, shares of a total, and two-level merging of sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TASKS_PER_MERGE = 1_000


def median_and_sums(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **sum_cols: Column
) -> DataFrame:
    """Return the exact `median` of `value_col` and the sum of each of `sum_cols` per group.

    Nulls are ignored, and a sum with no values is 0.

    Rows are pre-aggregated into a histogram, so only each group's distinct values are sorted. This
    suits counts such as stars: `n` distinct values sum to at least `n * (n - 1) / 2`, so even a
    trillion stars produce a histogram of under two million rows.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(
        F.count(value_col).alias("_count"),
        *(F.sum(column).alias(name) for name, column in sum_cols.items()),
    )
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum("_count").over(running_window) - F.sum("_count").over(
        group_window
    )
    lower_median = F.min(F.when(F.col("_past_half") >= 0, F.col(value_col))).cast(
        "double"
    )
    upper_median = F.min(F.when(F.col("_past_half") > 0, F.col(value_col))).cast(
        "double"
    )
    return (
        histogram.withColumn("_past_half", midpoint_offset)
        .groupBy(*group_cols)
        .agg(
            ((lower_median + upper_median) / 2).alias("median"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in sum_cols),
        )
    )


def share_of_total(column: str) -> Column:
    """Divide an integer column by its sum over all rows, returning null if the sum is 0.

    The window moves all rows to a single partition, so use it only on aggregated report rows.
    """
    total = F.sum(F.col(column).cast("decimal(20,0)")).over(Window.partitionBy())
    return F.try_divide(column, total.cast("double"))


def merge_group() -> Column:
    """Return a `merge_group` column for pre-aggregating sketches with few or no grouping keys.

    Each scan task emits a sketch. Merging in two levels avoids fetching them all in a single task.
    The assignment of rows to groups does not affect the result.
    """
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE).alias("merge_group")
