import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from starledger.operators.components import connected_components
from starledger.operators.random_walk import compute_pagerank
from starledger.plans.history.language_flow import language_pull_scores
from tests.comparison import run_sql
from tests.made_up_data import make_df


def stationary_distribution(weights: Counter, damping: float) -> dict:
    """Return the leading eigenvector of the damped transition matrix, keyed by node."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 1_024)[0]))


def test_connected_components_finds_chain_star_and_pairs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    chain_nodes = random.Random(0).sample(range(-500, 500), 1_000)
    star_nodes = range(1_000, 1_400)
    pairs = [(2**62 + 2 * index, 2**62 + 2 * index + 1) for index in range(20)]
    edges = [
        *pairwise(chain_nodes),
        *((node, star_nodes[7]) for node in star_nodes),
        *pairs,
        *pairs,
    ]
    rows = [{"node": node, "other": neighbor} for node, neighbor in edges]

    nodes_by_component = defaultdict(set)
    edges_df = make_df(session, rows, "node BIGINT, other BIGINT")
    for row in connected_components(edges_df, links_per_task=50).collect():
        nodes_by_component[row.component].add(row.node)

    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, [chain_nodes, star_nodes, *pairs])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_pagerank_matches_stationary_distribution_without_broadcast_joins(
    foreign_spark,
):
    weights = Counter({("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 2, ("d", "c"): 5})
    rows = [
        {"source": s, "target": t, "weight": weight}
        for (s, t), weight in weights.items()
    ]
    edges_df = make_df(
        foreign_spark, rows, "source STRING, target STRING, weight BIGINT"
    )
    scores = dict(compute_pagerank(edges_df).collect())
    assert scores == pytest.approx(stationary_distribution(weights, 0.85), abs=1e-11)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_language_pull_scores_match_stationary_distribution(request, spark, data):
    data_dir = request.getfixturevalue(data)
    migrations = run_sql(
        data_dir,
        """
        SELECT s.language AS source, c.language AS target
        FROM stored_repos AS s JOIN repo_catalog AS c USING (id)
        WHERE source <> target AND NOT list_has_any([source, target], ['Unknown', 'null'])
        """,
    ).to_pydict()
    rows = language_pull_scores(spark, data_dir).collect()
    expected = stationary_distribution(
        Counter(zip(migrations["source"], migrations["target"])), 0.85
    )
    assert {row.language: row.score for row in rows} == pytest.approx(
        expected, abs=1e-11
    )
    assert all(row.moves_in == migrations["target"].count(row.language) for row in rows)
    assert all(
        row.moves_out == migrations["source"].count(row.language) for row in rows
    )
