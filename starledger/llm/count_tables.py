"""Sharded aggregation and lookup by integer key, for tables with one entry per corpus n-gram.

Both operate on *parts*: rows with a `part` id and a `payload` of serialized columns. A part holds
either a block of encoded texts or a table shard. Keys are hash-partitioned on the full key and
deduplicated within each part before the shuffle, so frequent words or contexts do not cause skew.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import lengths_to_offsets, hash_rows, is_run_start
from starledger.llm.parcels import (
    PAYLOAD_SCHEMA,
    scatter_columns,
    scatter_order,
    gather_columns,
    pack_columns,
    unpack_columns,
)
from starledger.sources.scratch import materialize_and_release

Columns = list[np.ndarray]


@dataclass(frozen=True)
class CountTable:
    """A table with one part per shard: `key_width` columns of sorted keys, then value columns."""

    parts: DataFrame
    key_width: int
    value_width: int
    shards: int


# A table paired with a function that extracts the lookup keys from a part's columns.
Lookup = tuple[CountTable, Callable[[Columns], Columns]]


def map_blocks(
    parts_df: DataFrame,
    transform: Callable[[int, Columns], pa.RecordBatch],
    schema: str = PAYLOAD_SCHEMA,
) -> DataFrame:
    """Map each part to a record batch by calling `transform(part_id, columns)`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_id, payload in zip(batch["part"], batch["payload"]):
                yield transform(part_id.as_py(), unpack_columns(payload.as_py()))

    return parts_df.select("part", "payload").mapInArrow(map_partition, schema)


def compute_partial_sums(
    keys: Columns, values: Columns, num_shards: int
) -> pa.RecordBatch:
    """Sum a part's `values` by key and hash-partition the sums into shards."""
    keys, sums = _sum_by_key(keys, values)
    return scatter_columns([*keys, *sums], hash_rows(keys) % num_shards)


def merge_partial_sums(
    partial_sums_df: DataFrame,
    key_width: int,
    finalize: Callable[[int, Columns], Columns] | None = None,
) -> DataFrame:
    """Merge the output of `compute_partial_sums` into materialized shards.

    If given, `finalize(shard_id, sums)` computes the values to store in place of the sums.
    """

    def merge_shard(partials: pa.Table) -> pa.Table:
        shard_id = partials["part"][0].as_py()
        columns = gather_columns(partials)
        keys, sums = _sum_by_key(columns[:key_width], columns[key_width:])
        values = finalize(shard_id, sums) if finalize else sums
        return pa.table(
            {"part": [shard_id], "payload": [pack_columns([*keys, *values])]}
        )

    return materialize_and_release(
        partial_sums_df.groupBy("part").applyInArrow(merge_shard, PAYLOAD_SCHEMA),
        "sums",
    )


def map_with_lookups(
    parts_df: DataFrame,
    lookups: Sequence[Lookup],
    transform: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Call `transform(row, columns, *lookup_results)` on each part.

    `row` is the part as an Arrow table. Each lookup result holds that table's value columns, with
    one row per requested key and zeros for missing keys. Keys are shuffled to their shards, and
    only values are shuffled back.
    """
    response_dfs = [
        _lookup_values(parts_df, *lookup).withColumn("lookup", F.lit(lookup_id))
        for lookup_id, lookup in enumerate(lookups)
    ]
    lookup_specs = [
        (key_fn, table.shards, table.value_width) for table, key_fn in lookups
    ]

    def transform_part(row: pa.Table, responses: pa.Table) -> pa.Table:
        columns, lookup_results = gather_columns(row), []
        for lookup_id, (key_fn, num_shards, value_width) in enumerate(lookup_specs):
            keys, inverse = _unique_with_inverse(key_fn(columns))
            positions = np.empty(len(keys[0]), np.intp)
            positions[scatter_order(hash_rows(keys) % num_shards)] = np.arange(
                len(positions)
            )
            lookup_responses = responses.filter(
                responses["lookup"].to_numpy() == lookup_id
            ).sort_by("shard")
            values = (
                gather_columns(lookup_responses)
                or [np.zeros(0, np.int64)] * value_width
            )
            lookup_results.append([column[positions][inverse] for column in values])
        return transform(row, columns, *lookup_results)

    responses_by_part = functools.reduce(DataFrame.union, response_dfs).groupBy("asker")
    return (
        parts_df.groupBy("part")
        .cogroup(responses_by_part)
        .applyInArrow(transform_part, schema)
    )


def _lookup_values(
    parts_df: DataFrame, table: CountTable, key_fn: Callable
) -> DataFrame:
    key_width = table.key_width
    value_width = table.value_width
    num_shards = table.shards

    def build_requests(part_id: int, columns: Columns) -> pa.RecordBatch:
        keys, _ = _unique_with_inverse(key_fn(columns))
        requests = scatter_columns(keys, hash_rows(keys) % num_shards)
        return requests.append_column(
            "asker", pa.array(np.full(len(requests), part_id))
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        requests = requests.rename_columns({"part": "shard"})
        if not len(requests):
            return requests
        shard_columns = gather_columns(shard) or [np.zeros(0, np.int64)] * (
            key_width + value_width
        )
        request_keys = [
            unpack_columns(payload.as_py()) for payload in requests["payload"]
        ]
        lengths = [len(keys[0]) for keys in (shard_columns, *request_keys)]
        sort_keys = _encode_sort_keys(
            [
                np.concatenate(chunks)
                for chunks in zip(shard_columns[:key_width], *request_keys)
            ]
        )
        shard_keys, *probe_keys = np.split(sort_keys, lengths_to_offsets(lengths)[1:-1])
        # Append a sentinel row of zeros as the default for missing keys.
        padded_keys, *values = (
            np.append(column, 0) for column in (shard_keys, *shard_columns[key_width:])
        )
        payloads = []
        for keys in probe_keys:
            positions = np.searchsorted(shard_keys, keys)
            positions[padded_keys[positions] != keys] = len(shard_keys)
            payloads.append(pack_columns([column[positions] for column in values]))
        return requests.set_column(1, "payload", [payloads])

    requests_by_shard = map_blocks(
        parts_df, build_requests, f"{PAYLOAD_SCHEMA}, asker long"
    ).groupBy("part")
    cogrouped = requests_by_shard.cogroup(table.parts.groupBy("part"))
    return cogrouped.applyInArrow(probe_shard, "shard long, payload binary, asker long")


def _encode_sort_keys(keys: Columns) -> np.ndarray:
    """Encode each composite key as a single integer, preserving lexicographic order.

    Negative values are only supported for single-column keys.
    """
    sort_keys = keys[0]
    for column in keys[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(sort_keys.max(initial=0)) + 1) * radix >= 1 << 63:
            sort_keys = _unique_with_inverse([sort_keys])[1]
        sort_keys = sort_keys * radix + column
    return sort_keys


def _unique_with_inverse(keys: Columns) -> tuple[Columns, np.ndarray]:
    """Return the sorted unique rows and the inverse indices that reconstruct the input."""
    sort_keys = _encode_sort_keys(keys)
    order = np.argsort(sort_keys)
    is_first = is_run_start(sort_keys[order])
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    unique_indices = order[is_first]
    return [column[unique_indices] for column in keys], inverse


def _sum_by_key(keys: Columns, values: Columns) -> tuple[Columns, Columns]:
    keys, inverse = _unique_with_inverse(keys)
    return keys, [
        np.bincount(inverse, column).astype(column.dtype) for column in values
    ]
