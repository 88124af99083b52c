"""Bin packing of documents into fixed-capacity sequences, splitting only oversized documents.

A sequence fits at most two pieces longer than a third of its capacity, so these are paired first:
the longest with the longest that still fits. Smaller pieces are then packed best-fit decreasing.

Pieces of equal length are interchangeable, so both steps run on the length histogram, whose size
depends only on the capacity. The result matches a single pass over the whole corpus, with no wasted
space at partition boundaries. Each piece is assigned a slot by its rank among pieces of its length.
"""

import bisect
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starledger.llm.arrays import lengths_to_offsets
from starledger.llm.batches import in_small_batches
from starledger.llm.texts import select_id_and_text
from starledger.llm.tokenizing import ENCODING_BLOCK_BYTES, Encoder
from starledger.llm.words import iter_text_blocks
from starledger.operators.skew import MAX_PARTITIONS
from starledger.session import get_shuffle_partitions
from starledger.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# Buckets are hash partitioned, so using several per partition reduces skew.
_BUCKETS_PER_PARTITION = 16
# Approximate per-row overhead of a piece, excluding its token ids, measured in tokens.
_ROW_TOKENS = 32
_BUCKET_COUNTS_SCHEMA = pa.schema({"length": "int64", "lots": "int64"})
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)


class SlotAllocation(NamedTuple):
    """Slots for `pieces` pieces of the same `length`, starting at rank `first_rank`.

    Each sequence from `first_sequence` onwards gets `per_sequence` pieces at `first_offset`.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A range of consecutive sequences with the same slot layout."""

    gap: int
    first: int
    sequences: int


@in_small_batches
def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize, split and pack `docs` (`doc_id`, `text`), including duplicates and null ids.

    Returns one row per piece: `doc_id`, `piece` (0-based), `start` within the document, `length`,
    packed `ids`, `sequence_id` (0-based) and `offset`. An empty text yields one piece containing
    the end-of-text token. Only the first piece of a split document can be shorter than `capacity`.
    Pieces of equal length are ordered by hash bucket.
    """
    spark = docs.sparkSession
    pieces = materialize(_split_into_pieces(docs, encoder, capacity), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    allocations = [
        allocation._asdict() for allocation in plan_slots(histogram, capacity)
    ]
    plan = pa.Table.from_pylist(
        allocations, pa.schema(dict.fromkeys(SlotAllocation._fields, "int64"))
    )
    placements = (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(spark.createDataFrame(plan)), "length")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
        .where("slot >= 0 and slot < pieces")
    )
    return placements.select(
        *_PIECES_SCHEMA.names,
        F.expr("first_sequence + slot div per_sequence").alias("sequence_id"),
        F.expr("first_offset + slot % per_sequence * length").alias("offset"),
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        placements.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots for `histogram[length]` pieces of each length.

    The plan size is bounded regardless of the counts: each length adds at most three runs of
    sequences, and a sequence holds fewer than sqrt(2 * `capacity`) distinct lengths.
    """
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(plan.left)
    plan.match_large([length for length in lengths if 3 * length > capacity])
    for length in reversed(lengths):
        plan.best_fit(length)
    return plan.slots


def allocate_buckets_by_length(
    histogram: Mapping[int, int], num_buckets: int
) -> dict[int, int]:
    """Allocate about `num_buckets` buckets in proportion to data size, at least one per length."""
    sizes = {
        length: count * (length + _ROW_TOKENS) for length, count in histogram.items()
    }
    total = sum(sizes.values())
    return {
        length: math.ceil(num_buckets * size / total) for length, size in sizes.items()
    }


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.left = +Counter(histogram)
        self.slots: list[SlotAllocation] = []
        self._histogram = histogram
        self._capacity = capacity
        self._runs_by_gap: list[_SequenceRun] = []
        self._sequences = 0

    def match_large(self, lengths: list[int]) -> None:
        """Open sequences for all pieces of `lengths` (sorted ascending), pairing those that fit."""
        while lengths:
            longest = lengths[-1]
            num_candidates = bisect.bisect_right(lengths, self._capacity - longest)
            if num_candidates == len(lengths) and self.left[longest] == 1:
                num_candidates -= 1
            layout = Counter(
                [longest, lengths[num_candidates - 1]] if num_candidates else [longest]
            )
            run = self._open(
                min(self.left[length] // count for length, count in layout.items())
            )
            for length, count in layout.items():
                run = self._fill(run, length, count)
                if not self.left[length]:
                    lengths.remove(length)
            bisect.insort(self._runs_by_gap, run)

    def best_fit(self, length: int) -> None:
        """Pack the remaining pieces of `length`. A best-fit gap stays best until no more fit."""
        while self.left[length]:
            best_index = bisect.bisect_left(self._runs_by_gap, (length,))
            if best_index < len(self._runs_by_gap):
                run = self._runs_by_gap.pop(best_index)
            else:
                run = self._open(
                    max(1, self.left[length] // (self._capacity // length))
                )
            per_sequence = min(run.gap // length, self.left[length])
            num_used = min(run.sequences, self.left[length] // per_sequence)
            bisect.insort(
                self._runs_by_gap,
                self._fill(run._replace(sequences=num_used), length, per_sequence),
            )
            if num_used < run.sequences:
                remainder = _SequenceRun(
                    run.gap, run.first + num_used, run.sequences - num_used
                )
                bisect.insort(self._runs_by_gap, remainder)

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._sequences += num_sequences
        return _SequenceRun(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self.left[length]
        num_pieces = per_sequence * run.sequences
        self.slots.append(
            SlotAllocation(
                length,
                rank,
                num_pieces,
                run.first,
                per_sequence,
                self._capacity - run.gap,
            )
        )
        self.left[length] -= num_pieces
        return run._replace(gap=run.gap - per_sequence * length)


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's 0-based `rank` among pieces of the same length.

    Lengths can be heavily skewed, so pieces are ranked within hash buckets and offset by the
    cumulative bucket sizes. There is at most one bucket per length plus a fixed number per shuffle
    partition, which bounds the data collected to the driver and broadcast.
    """
    spark = pieces.sparkSession
    num_buckets = _BUCKETS_PER_PARTITION * min(
        get_shuffle_partitions(spark), MAX_PARTITIONS
    )
    allocation = allocate_buckets_by_length(histogram, num_buckets)
    bucket_counts = pa.table(
        [list(allocation), list(allocation.values())], schema=_BUCKET_COUNTS_SCHEMA
    )
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.col("lots"))
    bucketed = pieces.join(
        F.broadcast(spark.createDataFrame(bucket_counts)), "length"
    ).withColumn("lot", bucket)

    sizes = bucketed.groupBy("length", "lot").count().toArrow()
    sizes = sizes.sort_by([("length", "ascending"), ("lot", "ascending")])
    offsets = lengths_to_offsets(sizes["count"].to_numpy())[:-1]
    lengths = sizes["length"].to_numpy()
    base_ranks = sizes.append_column(
        "base", pa.array(offsets - offsets[lengths.searchsorted(lengths)])
    )
    window = Window.partitionBy("length", "lot").orderBy("doc_id", "piece", "ids")
    joined = bucketed.join(
        F.broadcast(spark.createDataFrame(base_ranks)), ["length", "lot"]
    )
    return joined.withColumn("rank", F.col("base") + F.row_number().over(window) - 1)


def _split_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    id_bytes = encoder.id_bytes

    def split_document(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        num_tokens = len(ids) // id_bytes
        offsets = [0, *range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity)]
        for index, (start, end) in enumerate(zip(offsets, offsets[1:])):
            yield doc_id, index, start, end - start, ids[
                start * id_bytes : end * id_bytes
            ]

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, ENCODING_BLOCK_BYTES):
            encoded = zip(block["doc_id"].to_pylist(), encoder.encode(block["text"]))
            rows = [
                piece
                for doc_id, ids in encoded
                for piece in split_document(doc_id, ids)
            ]
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    return select_id_and_text(docs).mapInArrow(
        encode_and_split, from_arrow_schema(_PIECES_SCHEMA)
    )
