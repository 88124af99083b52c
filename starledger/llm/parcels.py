"""Shuffle numeric columns as compressed binary payloads.

With one row per word or signature, Spark's per-row overhead is several times the size of the data.
Instead, each block of rows is serialised into a single binary payload per destination shard.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import SparkSession

from starledger.llm.arrays import runs
from starledger.session import get_shuffle_partitions

PAYLOAD_SCHEMA = "part long, payload binary"
ROWS_PER_SHARD = 2_000_000

_COLUMN_HEADER_DTYPE = np.dtype([("length", "<u4"), ("width", "u1"), ("is_float", "?")])


def choose_shard_count(spark: SparkSession, num_rows: int) -> int:
    """Return a shard count that keeps all cores busy and lets each shard fit in memory."""
    return max(get_shuffle_partitions(spark), math.ceil(num_rows / ROWS_PER_SHARD))


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress numeric columns, splitting them into byte planes for a much better ratio."""
    layout, planes = [], []
    for column in columns:
        is_float = column.dtype.kind == "f"
        bits = column.astype("<f8" if is_float else "<i8").view("<u8")
        width = (int(bits.max(initial=0)).bit_length() + 7) // 8
        layout.append((len(bits), width, is_float))
        planes += [bits.view(np.uint8)[byte::8].copy() for byte in range(width)]
    header = bytes([len(layout)]) + np.array(layout, _COLUMN_HEADER_DTYPE).tobytes()
    return zstandard.compress(b"".join([header, *planes]), 1)


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    """Decode a `pack_columns` payload into int64 or float64 columns."""
    data = zstandard.decompress(payload)
    layout = np.frombuffer(data, _COLUMN_HEADER_DTYPE, data[0], 1)
    columns, position = [], 1 + layout.nbytes
    for length, width, is_float in layout.tolist():
        column = np.zeros(length, "<f8" if is_float else "<i8")
        for byte in range(width):
            column.view(np.uint8)[byte::8] = np.frombuffer(
                data, np.uint8, length, position
            )
            position += length
        columns.append(column)
    return columns


def scatter_columns(
    columns: Sequence[np.ndarray], shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Partition `columns` into one payload per shard, preserving row order within each shard."""
    order = scatter_order(shard_ids)
    shard_ids, columns = shard_ids[order], [column[order] for column in columns]
    spans = list(runs(shard_ids))
    payloads = [
        pack_columns([column[start:end] for column in columns]) for start, end in spans
    ]
    unique_shards = shard_ids[[start for start, _ in spans]].astype(np.int64)
    return pa.record_batch(
        {"part": unique_shards, "payload": pa.array(payloads, pa.binary())}
    )


def scatter_order(shard_ids: np.ndarray) -> np.ndarray:
    """Return row indices in the order `scatter_columns` emits them: a stable sort by shard."""
    downcast_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    return np.argsort(downcast_ids, kind="stable")


def gather_columns(payloads: pa.Table) -> list[np.ndarray]:
    """Unpack the payloads and concatenate their columns in order."""
    unpacked = [unpack_columns(payload.as_py()) for payload in payloads["payload"]]
    return [np.concatenate(chunks) for chunks in zip(*unpacked)]
