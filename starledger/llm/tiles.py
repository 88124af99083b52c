"""Final verification stage of the Jaccard join: compare cells that share a bucket, tile by tile.

Each cell is split into chunks of bounded size, and a tile is a pair of chunks. One matrix product
gives all intersection sizes in a tile, so a set is shuffled once per tile rather than once per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import runs, is_run_start
from starledger.llm.partenum import SimilarityConfig
from starledger.operators.components import find_component_roots
from starledger.operators.joins import lookup
from starledger.sources.scratch import materialize, materialize_and_release

# Target shingles per chunk. A fixed per-set overhead also bounds the number of sets in a chunk.
CHUNK_SHINGLES = 1 << 17
_SHINGLES_PER_SET = 256
_COLUMNS_PER_BATCH = 4096


def compare_cells(
    sets: DataFrame,
    buckets: DataFrame,
    similarity: SimilarityConfig,
    *,
    spanning_only: bool,
) -> DataFrame:
    """Find similar pairs in `sets` (`doc_id`, `shingles`, `cell`), except within an attached cell.

    Returns `class_id`, `other_id` and `jaccard`. With `spanning_only`, each tile emits only enough
    id pairs to preserve its connected components, and `jaccard` is omitted.
    """
    pairs = materialize(_find_candidate_cell_pairs(sets, buckets), "cell-pairs")
    candidate_cells = pairs.select(
        F.explode(F.array("left", "right")).alias("cell")
    ).distinct()
    candidate_sets = lookup(sets, candidate_cells, ["cell"], spread_by="doc_id")
    matchable_sets = materialize_and_release(
        _prune_unmatchable_sets(candidate_sets, similarity), "open-sets"
    )

    size = F.size("shingles")
    cell_stats = matchable_sets.groupBy("cell").agg(
        F.ceil(
            F.sum(F.least(size + _SHINGLES_PER_SET, F.lit(CHUNK_SHINGLES)))
            / CHUNK_SHINGLES
        ),
        F.min(size),
        F.max("largest_partner"),
    )
    cell_stats = materialize(
        cell_stats.toDF("cell", "chunks", "smallest", "largest_partner"), "cell-sizes"
    )
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).alias("chunk")
    with_chunk_counts = lookup(
        matchable_sets,
        cell_stats.select("cell", "chunks"),
        ["cell"],
        spread_by="doc_id",
    )
    chunked = with_chunk_counts.select(
        "doc_id", "shingles", F.struct("cell", chunk).alias("side")
    )
    tiled = chunked.join(_assign_chunks_to_tiles(pairs, cell_stats), "side").drop(
        "side"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, edges, jaccard = _find_tile_links(tile, similarity)
        if spanning_only:
            roots = ids[find_component_roots(edges, len(ids))]
            return pa.table(
                {"class_id": roots[roots != ids], "other_id": ids[roots != ids]}
            )
        min_ids, max_ids = np.sort(ids[edges], axis=0)
        return pa.table({"class_id": min_ids, "other_id": max_ids, "jaccard": jaccard})

    schema = "class_id long, other_id long" + (
        "" if spanning_only else ", jaccard double"
    )
    return tiled.groupBy("tile").applyInArrow(compare_tile, schema)


def _find_candidate_cell_pairs(sets: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the cell pairs (`left` <= `right`) that share a bucket and may contain a new match."""
    bucket_cells = buckets.join(sets.select("doc_id", "cell"), "doc_id")
    bucket_cells = bucket_cells.groupBy("signature", "cell").count()
    left_cells = bucket_cells.toDF("signature", "left", "holders")
    right_cells = bucket_cells.select("signature", F.col("cell").alias("right"))
    needs_self_join = (
        (F.col("left") == F.col("right"))
        & (F.col("holders") > 1)
        & ~F.col("left.attached")
    )
    pairs = left_cells.join(right_cells, "signature").filter(
        (F.col("left") < F.col("right")) | needs_self_join
    )
    return pairs.select("left", "right").distinct()


def _prune_unmatchable_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the sets that can still match, adding `largest_partner`, the maximum size of a match.

    A shingle unique to one set cannot be in any intersection. This prunes, in linear time,
    documents that only share a quoted passage or template.
    """
    doc_frequencies = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    size = F.size("shingles").cast("long")
    percent = similarity.percent
    max_overlap = size - F.coalesce("own", F.lit(0))
    max_match_size = F.floor(max_overlap * (100 + percent) / percent) - size
    return (
        sets.join(unique_counts, "doc_id", "left")
        .filter(similarity.links(max_overlap, size, max_overlap))
        .select("doc_id", "shingles", "cell", max_match_size.alias("largest_partner"))
    )


def _assign_chunks_to_tiles(pairs: DataFrame, cell_stats: DataFrame) -> DataFrame:
    """Return the one or two chunks (`side`) of each `tile`, with `is_left` and `is_right` flags."""
    with_stats = pairs
    for side, other_side in (("left", "right"), ("right", "left")):
        side_stats = cell_stats.select(
            F.col("cell").alias(side), F.struct("*").alias(f"{side}_is")
        )
        with_stats = lookup(
            with_stats, side_stats, [side], spread_by=other_side, skewed_like=pairs
        )
    tiles = with_stats.filter(
        "left_is.largest_partner >= right_is.smallest"
        " and right_is.largest_partner >= left_is.smallest"
    )
    for side in ("left", "right"):
        chunks = F.explode(F.sequence(F.lit(0), F.col(f"{side}_is.chunks") - 1))
        chunk_key = F.struct(F.col(side).alias("cell"), "chunk")
        tiles = tiles.withColumn("chunk", chunks).withColumn(side, chunk_key)
    sides = F.explode(F.array_distinct(F.array("left", "right")))
    return (
        tiles.filter(F.col("left") <= F.col("right"))
        .withColumn("side", sides)
        .select(
            "side",
            F.struct("left", "right").alias("tile"),
            (F.col("side") == F.col("left")).alias("is_left"),
            (F.col("side") == F.col("right")).alias("is_right"),
        )
    )


def _find_tile_links(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return a tile's ids, its matches as a 2 x n array of row indices, and their similarities."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    is_left, is_right = (np.asarray(tile[side]) for side in ("is_left", "is_right"))
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)

    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    row_idx = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    batch_idx, col_idx = np.divmod(
        np.cumsum(is_first[is_shared]) - 1, _COLUMNS_PER_BATCH
    )
    overlap = np.zeros((len(left_rows), len(right_rows)))
    for start, end in runs(batch_idx):
        incidence = np.zeros((len(sizes), col_idx[end - 1] + 1), np.float32)
        incidence[row_idx[start:end], col_idx[start:end]] = 1
        overlap += incidence[left_rows] @ incidence[right_rows].T

    is_match = similarity.links(overlap, sizes[left_rows, None], sizes[right_rows])
    left, right = np.nonzero(
        np.triu(is_match, 1) if (is_left & is_right).any() else is_match
    )
    edges = np.array([left_rows[left], right_rows[right]])
    overlap = overlap[left, right]
    return (
        tile["doc_id"].to_numpy(),
        edges,
        overlap / (sizes[edges].sum(axis=0) - overlap),
    )
