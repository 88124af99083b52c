"""Ordered window functions that stay parallel under key skew.

`Window.partitionBy(key)` sorts all rows of a key in one task. The functions here return the same
values with the same single shuffle, but evaluate the window per segment of a hot key (see `skew`).

Rows are sorted by `order`, ascending with nulls first. The order of ties is nondeterministic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starledger.operators.skew import HotKeySegments, sample_for_skew


@dataclass(frozen=True)
class SegmentedWindowFunction:
    """A window function that can be computed per segment.

    `over` applies it to a window, `sum_up` aggregates a segment to a single value, and `combine`
    merges the segment-local result with the carry, which is the result over the other segments.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    sum_up: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column | str) -> SegmentedWindowFunction:
    """Build a lag: the value in the previous row, or null in a key's first row."""
    return _adjacent_value(value, F.lag, F.max_by)


def lead_value(value: Column | str) -> SegmentedWindowFunction:
    """Build a lead: the value in the next row, or null in a key's last row."""
    return _adjacent_value(value, F.lead, F.min_by)


def max_before(value: Column) -> SegmentedWindowFunction:
    """Build a running maximum of the non-null values in preceding rows; null if there are none."""
    return SegmentedWindowFunction(
        value,
        over=lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        sum_up=F.max,
        combine=F.greatest,
    )


def sum_before(value: Column) -> SegmentedWindowFunction:
    """Build a running sum of the non-null values in preceding rows; 0 if there are none."""
    return SegmentedWindowFunction(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_rows_frame(window)),
        sum_up=F.sum,
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def with_running_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: SegmentedWindowFunction
) -> DataFrame:
    """Add the running `columns`, computed per key.

    Each segment of a hot key is aggregated to one row, and these summaries carry values across
    segment boundaries. This takes extra passes, so `rows` should be a scan or cached. Without
    keys, the window is global and the result is range-partitioned by `order`.
    """
    segments = HotKeySegments(sample_for_skew(rows), keys, order)
    segmented = segments.place(rows)
    if not keys:
        segmented = segmented.repartitionById(segments.count, "_stretch")
    window = Window.partitionBy(*keys, "_stretch").orderBy(*order)
    local_cols = {name: func.over(func.value, window) for name, func in columns.items()}
    windowed = segmented.withColumns(local_cols)

    carry_cols = dict.fromkeys(columns, F.lit(None))
    if segments.count > 1:
        segment_carry = _compute_segment_carry(rows, keys, segments, columns)
        windowed = windowed.join(F.broadcast(segment_carry), "_stretch", "left")
        carry_cols = {name: F.col("_outside")[name] for name in columns}
    combined_cols = {
        name: func.combine(F.col(name), carry_cols[name])
        for name, func in columns.items()
    }
    return windowed.withColumns(combined_cols).select(*rows.columns, *columns)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add `previous`, the `value` in the previous row of the same key.

    Unlike `with_running_columns`, this needs no segment summaries: the last row of each segment is
    replicated into the next. If a `sample` is given, which must be a subset of `rows`, then `rows`
    is evaluated only once.
    """
    segments = HotKeySegments(
        sample_for_skew(rows) if sample is None else sample, keys, order
    )
    segment_offset = F.explode(
        F.when(F.col("_at_cut"), F.lit([0, 1])).otherwise(F.lit([0]))
    )
    window = Window.partitionBy(*keys, F.col("_stretch") + F.col("_lent")).orderBy(
        *order
    )
    return (
        segments.place(rows)
        .withColumn("_lent", segment_offset)
        .withColumn("previous", F.lag(value).over(window))
        .filter(F.col("_lent") == 0)
        .select(*rows.columns, "previous")
    )


def _compute_segment_carry(
    rows: DataFrame,
    keys: Sequence[str],
    segments: HotKeySegments,
    columns: dict[str, SegmentedWindowFunction],
) -> DataFrame:
    """Return one row per segment, with `_outside`: the results over its key's other segments."""
    summaries = (
        segments.place(rows, hot_only=True)
        .withColumn("_position", segments.position)
        .groupBy(*keys, "_stretch")
        .agg(*(func.sum_up(func.value).alias(name) for name, func in columns.items()))
    )
    window = Window.partitionBy(*keys).orderBy("_stretch")
    carry_cols = (
        func.over(F.col(name), window).alias(name) for name, func in columns.items()
    )
    return summaries.select("_stretch", F.struct(*carry_cols).alias("_outside"))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _adjacent_value(
    value: Column | str, offset_func: Callable, boundary_agg: Callable
) -> SegmentedWindowFunction:
    def over(column: Column, window: WindowSpec) -> Column:
        # The struct distinguishes a null value in the adjacent row from having no adjacent row.
        has_adjacent_row = offset_func(F.lit(True)).over(window)
        return F.when(
            has_adjacent_row, F.struct(offset_func(column).over(window).alias("value"))
        )

    return SegmentedWindowFunction(
        F.col(value) if isinstance(value, str) else value,
        over=over,
        sum_up=lambda column: boundary_agg(column, "_position"),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )
