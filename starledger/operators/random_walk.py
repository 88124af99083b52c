"""PageRank: the stationary distribution of a random walk on a weighted graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.joins import lookup
from starledger.sources.scratch import materialize

# Number of steps per job, after which the lineage is truncated and convergence is checked.
STEPS_PER_PASS = 6


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute a PageRank `score` per `node` from edges of `source`, `target` and positive `weight`.

    With probability `damping` the walk follows an edge, chosen by weight. Otherwise, and always at
    a dangling node, it teleports to a random node. Multi-step passes repeat until no score changes
    by more than `tolerance`. `edges` is read several times, so it should be a table scan.
    """
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("total")), "totals"
    )
    probability = (damping * F.col("weight") / F.col("total")).alias("chance")
    transitions = lookup(edges, out_weights, ["source"], spread_by="target")
    transitions = materialize(
        transitions.select(F.col("source").alias("node"), "target", probability),
        "moves",
    )

    endpoints = edges.unpivot([], ["source", "target"], "end", "node")
    teleport_probability = F.min(
        F.when(F.col("end") == "source", 1 - damping).otherwise(1.0)
    )
    nodes = endpoints.groupBy("node").agg(teleport_probability.alias("jump_chance"))
    state = nodes.withColumns({"score": F.lit(1.0), "before": F.lit(0.0)})
    score = F.col("score")
    while True:
        state = materialize(state, "scores")
        total_score, teleport_mass, max_delta = state.agg(
            F.sum(score),
            F.avg(score * F.col("jump_chance")),
            F.max(F.abs(score - F.col("before"))),
        ).first()
        scores = state.select(
            "node", "jump_chance", (score / total_score).alias("score")
        )
        if not total_score or max_delta <= tolerance:
            return scores.drop("jump_chance")
        new_scores = _run_walk_pass(
            scores, transitions, arrivals=teleport_mass / total_score
        )
        state = scores.withColumnRenamed("score", "before").join(new_scores, "node")


def _run_walk_pass(
    scores: DataFrame, transitions: DataFrame, arrivals: float
) -> DataFrame:
    """Run one pass of power iteration, adding teleport mass `arrivals` to each node per step."""
    teleports = scores.select("node", F.lit(arrivals).alias("score"))
    for _ in range(STEPS_PER_PASS):
        # All steps in a pass reuse the same shuffle of the transitions.
        contribs = transitions.join(scores, "node").select(
            "target", F.col("chance") * F.col("score")
        )
        scores = (
            teleports.union(contribs).groupBy("node").agg(F.sum("score").alias("score"))
        )
    return scores
