"""Find and replace text spans with Spark built-ins. Offsets are zero-based, in code points."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.llm.texts import let


def empty_spans() -> Column:
    """Return an empty array with the same type as the result of `find_spans`."""
    return F.array().cast("array<struct<start:int,end:int,value:string>>")


def find_spans(text: Column, pattern: Column) -> Column:
    """Return the `start`, `end` and `value` of the leftmost non-overlapping matches.

    Spark does not expose match offsets, so they are derived from the lengths of the matches and
    the gaps between them. The pattern must not match the empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = _prefix_scan(lengths, lambda current, previous: current + previous)
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(empty_spans())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`. `spans` must be sorted by `start`.

    A span that starts inside an earlier one is removed without inserting its replacement.
    """

    def rebuild_text(max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            gap = F.substring(text, prev_end + 1, span["start"] - prev_end)
            return F.when(span["start"] >= prev_end, F.concat(gap, span["replacement"]))

        suffix = F.substr(text, F.array_max(max_ends) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    replaced = let(_prefix_scan(spans["end"], F.greatest), rebuild_text)
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of a non-empty array with a Hillis-Steele scan."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        return F.aggregate(exponents, values.cast("array<int>"), scan_step)

    return let(numbers, scan)
