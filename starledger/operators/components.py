"""Connected components by randomised contraction.

Each iteration assigns new pseudo-random priorities and maps every node to the minimum-priority node
among itself and its neighbours. The graph shrinks by a constant factor per iteration regardless of
topology, so a path of a million edges takes about twenty iterations rather than a million
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.joins import lookup
from starledger.sources.scratch import materialize

# Number of Arrow batches of edges that a task processes at a time during path compression.
_BATCHES_PER_CHUNK = 200


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each connected `node` with its `component`, the id of a representative member.

    `edges` is undirected and has the integer columns `node` and `other`. As the graph shrinks, it
    is coalesced into fewer partitions of about `links_per_task` edges each.
    """
    mappings = []
    edges = _drop_self_loops(edges)
    for iteration in itertools.count():
        edges = materialize(_compress_paths(edges, iteration), "links")
        num_edges = edges.count()
        if mappings and not num_edges:
            break
        mappings.append(
            materialize(_find_min_priority_neighbours(edges, iteration), "merges")
        )
        contracted = _drop_self_loops(_contract_edges(edges, mappings[-1]))
        edges = contracted.coalesce(num_edges // links_per_task + 1)

    components = mappings.pop()
    for mapping in reversed(mappings):
        roots = components.toDF("component", "merged_into")
        resolved = lookup(mapping, roots, ["component"], spread_by="node", how="left")
        components = resolved.select(
            "node", F.nvl("merged_into", "component").alias("component")
        )
    return components


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map nodes 0 to `num_nodes` - 1 to the smallest node reachable through `edges` (2 x n)."""
    # Vectorised union-find: attach each edge's larger root to its smaller one, then compress paths.
    root = np.arange(num_nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("other")).distinct()


def _priority(node_col: str, iteration: int) -> Column:
    return F.xxhash64(F.lit(iteration), node_col)


def _find_min_priority_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum-priority node among itself and its neighbours."""
    node_is_min = _priority("node", iteration) < _priority("other", iteration)
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.when(node_is_min, F.col("node")).otherwise(F.col("other")).alias("offer"),
    )
    representative = F.min_by("offer", _priority("offer", iteration))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    node_mapped = lookup(
        edges, mapping.toDF("node", "new_node"), ["node"], spread_by="other"
    )
    other_mapping = mapping.toDF("other", "new_other")
    both_mapped = lookup(
        node_mapped, other_mapping, ["other"], spread_by="node", skewed_like=edges
    )
    return both_mapped.select("new_node", "new_other").toDF("node", "other")


def _compress_paths(edges: DataFrame, iteration: int) -> DataFrame:
    """Within each task, link every node directly to its local component's minimum-priority node.

    This preserves the components, and lets each local component contract in a single iteration.
    """

    def to_star_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
            node, other, *priorities = map(
                np.asarray, pa.Table.from_batches(chunk).columns
            )
            ids, first_idx, endpoints = np.unique(
                [node, other], return_index=True, return_inverse=True
            )
            # Reindex by priority, so that a component's smallest index has the minimum priority.
            by_priority = np.argsort(np.concatenate(priorities)[first_idx])
            nodes = ids[by_priority]
            endpoints = np.argsort(by_priority)[endpoints].reshape(2, -1)
            root = find_component_roots(endpoints, len(nodes))
            is_leaf = nodes != nodes[root]
            yield pa.record_batch(
                {"node": nodes[is_leaf], "other": nodes[root][is_leaf]}
            )

    priorities = [
        _priority(col, iteration).alias(f"{col}_priority") for col in ("node", "other")
    ]
    return edges.select("node", "other", *priorities).mapInArrow(
        to_star_graphs, "node long, other long"
    )
