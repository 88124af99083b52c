"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

A folder contains shards in ascending `doc_id` order. Each has three headerless little-endian files:

    <name>.ids       unsigned 16- or 32-bit: all token ids in the shard
    <name>.offsets   unsigned 64-bit: each document's start offset, then the total token count
    <name>.docs      signed 64-bit: each document's id

The Parquet table `manifest` lists the shards, with `base` as each shard's global token offset. It
is written last, and only the shards it lists belong to the corpus. Each task attempt uses unique
file names, so a failed or speculative attempt can leave orphaned files but never corrupt a shard.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.arrays import lengths_to_offsets, runs
from starledger.llm.batches import in_small_batches
from starledger.llm.texts import select_id_and_text, text_hash
from starledger.llm.tokenizing import ENCODING_BLOCK_BYTES, Encoder
from starledger.llm.words import BLOCK_BYTES, iter_text_blocks
from starledger.session import get_write_parallelism
from starledger.sources import files
from starledger.sources.outputs import write_table
from starledger.sources.scratch import materialize

SHARD_BYTES = 256 << 20

_SHARDS_SCHEMA = (
    "task int, number int, name string, n_docs long, n_unnamed long, n_tokens long"
)


class Shard(NamedTuple):
    """A loaded shard. The tokens of document `doc_ids[i]` are `ids[offsets[i]:offsets[i + 1]]`."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray


@in_small_batches
def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Tokenise `docs` (`doc_id`, `text`) into shards in a new `folder` and return the manifest.

    An empty text encodes to just the end token. Null ids sort first; rows with duplicate ids are
    all written, ordered by text hash. Executors must be able to access `folder` through PyArrow.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a tokenised corpus")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches, ENCODING_BLOCK_BYTES)
        for shard_idx, first_block in enumerate(blocks):
            entry = _write_shard(
                itertools.chain([first_block], blocks), folder, encoder, shard_bytes
            )
            shard_key = {
                "task": np.int32(TaskContext.get().partitionId()),
                "number": np.int32(shard_idx),
            }
            yield pa.RecordBatch.from_pylist([shard_key | entry])

    sort_keys = ["doc_id", "text_hash"]
    hashed_docs = select_id_and_text(docs, text_hash().alias("text_hash"))
    sorted_docs = hashed_docs.repartitionByRange(
        get_write_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = materialize(
        sorted_docs.mapInArrow(write_partition, _SHARDS_SCHEMA), "shards"
    )
    # The unpartitioned window only processes one row per shard.
    running_total = F.sum("n_tokens").over(Window.orderBy("task", "number"))
    extra_cols = {
        "base": running_total - F.col("n_tokens"),
        "id_bytes": F.lit(encoder.id_bytes),
    }
    return write_table(
        shards.withColumns(extra_cols).drop("task", "number"), f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and packed `ids`."""
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            shard = open_shard(folder, entry["name"], entry["id_bytes"])
            offsets = shard.offsets.astype(np.int64)
            for start, end in runs(offsets[:-1] * entry["id_bytes"] // BLOCK_BYTES):
                bounds = offsets[start : end + 1]
                is_null_id = np.arange(start, end) < entry["n_unnamed"]
                ids = [
                    shard.ids[slice(*span)].tobytes()
                    for span in itertools.pairwise(bounds)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard.doc_ids[start:end], mask=is_null_id),
                        "start": entry["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = manifest.repartitionByRange(get_write_parallelism(spark), "base")
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def open_shard(folder: str, name: str, id_bytes: int) -> Shard:
    """Memory-map a local shard, or read it into memory from a remote filesystem such as S3."""
    filesystem, path = _resolve_filesystem(folder)

    def load(extension: str, dtype: str) -> np.ndarray:
        opener = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        with opener(f"{path}/{name}.{extension}") as file:
            return np.frombuffer(file.read_buffer(), dtype)

    shard = Shard(
        load("docs", "<i8"), load("offsets", "<u8"), load("ids", f"<u{id_bytes}")
    )
    if len(shard.offsets) != len(shard.doc_ids) + 1 or shard.offsets[-1] != len(
        shard.ids
    ):
        raise ValueError(
            f"The files of shard {name} in {folder} do not agree in length"
        )
    return shard


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    # PyArrow uses the s3 scheme where Hadoop uses s3a.
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _write_shard(
    blocks: Iterable[pa.RecordBatch], folder: str, encoder: Encoder, shard_bytes: int
) -> dict:
    """Write blocks until the shard is full or the input ends, and return its manifest entry."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"shard-{uuid.uuid4().hex}"
    doc_ids, lengths = [], []
    with filesystem.open_output_stream(f"{path}/{name}.ids") as file:
        for block in blocks:
            encoded = encoder.encode(block["text"])
            file.write(b"".join(encoded))
            doc_ids += block["doc_id"].to_pylist()
            lengths += [len(ids) // encoder.id_bytes for ids in encoded]
            if file.tell() >= shard_bytes:
                break
    indexes = {
        "offsets": lengths_to_offsets(lengths).astype("<u8"),
        "docs": np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
    }
    for extension, values in indexes.items():
        with filesystem.open_output_stream(f"{path}/{name}.{extension}") as file:
            file.write(values.tobytes())
    counts = {
        "n_docs": len(doc_ids),
        "n_unnamed": doc_ids.count(None),
        "n_tokens": sum(lengths),
    }
    return {"name": name} | counts
