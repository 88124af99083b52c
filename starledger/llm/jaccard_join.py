"""An exact self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. Classes are bucketed by PartEnum signature, so that every similar pair shares a bucket.
3. Each candidate is compared with one *pivot*, the most central document in its buckets. This one
   comparison per document connects nearly all of a near-duplicate group, regardless of its size.
4. Candidates with the same pivot and comparison result form a *cell*. Cells that share a bucket and
   are not known to be connected are compared in tiles of bounded size, after pruning documents that
   have too many unique shingles to match anything.

Bucket sizes are not capped and no similar pair is missed. Each id identifies one document: if rows
share an id, the one with the most shingles is compared, with ties broken by hash. Rows with a null
id are not compared, and texts with no words never match.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.arrays import to_list_array, hash_rows, is_run_start
from starledger.llm.batches import in_small_batches
from starledger.llm.parcels import (
    PAYLOAD_SCHEMA,
    scatter_columns,
    gather_columns,
    choose_shard_count,
)
from starledger.llm.partenum import SimilarityConfig
from starledger.llm.texts import select_id_and_text
from starledger.llm.tiles import compare_cells
from starledger.llm.words import iter_text_blocks
from starledger.operators.components import connected_components
from starledger.operators.joins import lookup, split_by_bitmap_filter
from starledger.sources.scratch import materialize, materialize_and_release


def find_similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group `docs` (`doc_id`, `text`) into connected components of the similarity graph.

    For each row, returns `doc_id`, `n_shingles`, `component_id` (the smallest id in its component,
    possibly its own) and `class_id` (the smallest id with the same shingle set).
    """
    members, buckets, candidates = _generate_candidates(docs, similarity)
    pivots = candidates.select(
        F.col("doc_id").alias("pivot"), F.col("shingles").alias("its")
    )
    pivots = pivots.join(candidates.select("pivot").distinct(), "pivot", "semi")
    overlap = F.size(F.array_intersect("shingles", "its")).cast("long")
    matches_pivot = similarity.links(overlap, F.size("shingles"), F.size("its")).alias(
        "attached"
    )
    pivot_pairs = lookup(candidates, pivots, ["pivot"], spread_by="doc_id")
    cell = F.struct("pivot", matches_pivot).alias("cell")
    cell_members = materialize_and_release(
        pivot_pairs.select("doc_id", "shingles", cell), "cells"
    )

    pivot_edges = cell_members.filter("cell.attached").select("doc_id", "cell.pivot")
    cell_edges = compare_cells(cell_members, buckets, similarity, spanning_only=True)
    components = materialize(
        connected_components(pivot_edges.union(cell_edges).toDF("node", "other")),
        "linked",
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    labeled = lookup(components, min_ids, ["component"], spread_by="node")
    component_ids = materialize(
        labeled.select(F.col("node").alias("class_id"), "least"), "components"
    )
    return lookup(
        members, component_ids, ["class_id"], spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        F.nvl("least", "class_id").alias("component_id"),
        "class_id",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the class membership of each row.

    Pairs have `class_id`, a greater `other_id` and `jaccard`; a group of n distinct near-duplicates
    produces about n^2/2 pairs. Memberships have `doc_id`, `n_shingles` and `class_id`.
    """
    members, buckets, candidates = _generate_candidates(docs, similarity)
    cell_members = candidates.withColumn(
        "cell", F.struct("pivot", F.lit(False).alias("attached"))
    )
    return (
        compare_cells(cell_members, buckets, similarity, spanning_only=False),
        members,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, plus all rows with a null id."""
    id_counts = (
        find_similar_groups(docs, similarity).groupBy("doc_id", "component_id").count()
    )
    duplicate_ids = id_counts.filter("doc_id != component_id or count > 1").select(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("is_repeated_winner")
    )
    duplicate_ids = materialize(duplicate_ids, "near-copies")
    candidates, non_candidates = split_by_bitmap_filter(docs, duplicate_ids, ["doc_id"])
    entries = duplicate_ids.select(F.struct("*").alias("entry"))
    same_id = candidates["doc_id"] == entries["entry"].doc_id
    repeated_canonical = candidates.join(
        entries, same_id & entries["entry"].is_repeated_winner, "semi"
    )
    unaffected = non_candidates.union(candidates.join(entries, same_id, "anti"))
    return unaffected.union(repeated_canonical.dropDuplicates(["doc_id"]))


@in_small_batches
def _generate_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's class, the multi-class buckets, and their members' shingles and pivots."""
    texts = select_id_and_text(docs)
    summaries = materialize(
        _with_shingle_sets(texts, similarity, keep_shingles=False), "summaries"
    )
    members, classes = _group_identical_sets(summaries)

    total_shingles = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    num_shards = choose_shard_count(docs.sparkSession, total_shingles)
    signatures = _find_shared_signatures(
        texts.filter("doc_id is not null"), similarity, num_shards
    )
    signatures = materialize_and_release(
        signatures.join(classes, "doc_id", "semi"), "signatures"
    )
    sizes = (
        signatures.groupBy("signature")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    buckets = materialize(
        lookup(signatures, sizes, ["signature"], spread_by="doc_id"), "buckets"
    )

    pivots = _select_pivots(buckets).join(
        classes.withColumnRenamed("digest", "chosen"), "doc_id"
    )
    pivots = materialize_and_release(pivots, "pivots")
    prefiltered, _ = split_by_bitmap_filter(texts, pivots, ["doc_id"])
    shingle_sets = _with_shingle_sets(prefiltered.join(pivots, "doc_id"), similarity)
    candidates = shingle_sets.filter("digest = chosen").select(
        "doc_id", "pivot", "shingles"
    )
    return (
        members,
        buckets,
        materialize_and_release(candidates.dropDuplicates(["doc_id"]), "sets"),
    )


def _with_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, keep_shingles: bool = True
) -> DataFrame:
    """Replace `text` with `n_shingles`, a `digest` of the shingle set and optionally `shingles`."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, offsets = similarity.sets(block["text"])
            spans = itertools.pairwise(offsets.tolist())
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end]) for start, end in spans
            ]
            new_cols = {"n_shingles": np.diff(offsets), "digest": digests}
            if keep_shingles:
                new_cols["shingles"] = to_list_array(shingles, offsets)
            passthrough = block.drop_columns("text")
            yield pa.record_batch(
                dict(zip(passthrough.column_names, passthrough.columns)) | new_cols
            )

    schema = f"{docs.drop('text').schema.toDDL()}, n_shingles long, digest binary"
    return docs.mapInArrow(
        compute_shingles, f"{schema}, shingles array<long>" if keep_shingles else schema
    )


def _group_identical_sets(summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row with its `class_id`, and the `digest` and `doc_id` of each non-empty set."""
    non_empty = summaries.filter("doc_id is not null and n_shingles > 0")
    largest_set_digest = F.max(F.struct("n_shingles", "digest"))["digest"]
    doc_digests = materialize(
        non_empty.groupBy("doc_id").agg(largest_set_digest.alias("digest")), "digests"
    )
    min_id = F.min("doc_id").alias("first")
    classes = materialize(doc_digests.groupBy("digest").agg(min_id), "classes")
    class_ids = lookup(doc_digests, classes, ["digest"], spread_by="doc_id").drop(
        "digest"
    )
    members = summaries.join(class_ids, "doc_id", "left").select(
        "doc_id", "n_shingles", F.nvl("first", "doc_id").alias("class_id")
    )
    return materialize(members, "members"), classes.withColumnRenamed("first", "doc_id")


def _find_shared_signatures(
    docs: DataFrame, similarity: SimilarityConfig, num_shards: int
) -> DataFrame:
    """Return (`signature`, `doc_id`) pairs for signatures that occur more than once."""

    def find_duplicates(
        signatures: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(signatures)
        is_first = is_run_start(signatures[order])
        return order, is_first, ~(is_first & np.roll(is_first, -1))

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            signatures, doc_indices = similarity.signatures(
                *similarity.sets(block["text"])
            )
            order, is_first, is_shared = find_duplicates(signatures)
            signatures = signatures[order]
            doc_ids = block["doc_id"].to_numpy()[doc_indices[order]]
            # Send each signature to its shard once per block. Repeats are known to be shared, so
            # they can be salted, which avoids skew from a signature found in a third of all rows.
            shard_keys = np.where(is_first, signatures, hash_rows([signatures, order]))
            yield scatter_columns(
                [signatures, doc_ids, is_shared], shard_keys % num_shards
            )

    def filter_shared(payloads: pa.Table) -> pa.Table:
        signatures, doc_ids, known_shared = gather_columns(payloads)
        order, _, is_shared = find_duplicates(signatures)
        indices = order[is_shared | (known_shared[order] > 0)]
        return pa.table({"signature": signatures[indices], "doc_id": doc_ids[indices]})

    by_shard = docs.mapInArrow(emit_signatures, PAYLOAD_SCHEMA).groupBy("part")
    return by_shard.applyInArrow(filter_shared, "signature long, doc_id long")


def _select_pivots(buckets: DataFrame) -> DataFrame:
    """Select each document's pivot: the member of its buckets with the largest total bucket size."""
    centrality = buckets.groupBy("doc_id").agg(F.sum("holders").alias("centrality"))
    most_central = F.max(F.struct("centrality", "doc_id")).alias("leader")
    leaders = buckets.join(centrality, "doc_id").groupBy("signature").agg(most_central)
    with_leaders = lookup(
        buckets, materialize(leaders, "leaders"), ["signature"], spread_by="doc_id"
    )
    return with_leaders.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("pivot"))
