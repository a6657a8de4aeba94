"""Weighted PageRank on an undirected graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from jobmart.operators.joins import lookup_join
from jobmart.sources.scratch import checkpoint

CHECKPOINT_INTERVAL = 7


def _step(
    directed_edges: DataFrame, scores: DataFrame, teleport: float, damping: float
) -> DataFrame:
    is_self_loop = col("node") == col("target")
    incoming_score = F.sum(col("score") * col("weight") / col("strength"))
    return (
        lookup_join(
            directed_edges, scores.select("node", "score", "strength"), ["node"]
        )
        .groupBy(col("target").alias("node"))
        .agg(
            count_if(~is_self_loop).alias("neighbours"),
            F.sum("weight").alias("strength"),
            (teleport + damping * incoming_score).alias("score"),
            F.max(when(is_self_loop, col("score"))).alias("earlier_score"),
        )
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute ``(node, neighbours, strength, score)`` from one ``(a, b, weight)`` row per edge.

    Scores sum to 1. Iteration stops when no score changes by more than ``tolerance`` times the
    teleport term, which bounds the relative error of every score, however small, by ``tolerance``.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    directions = array(
        struct(col("a").alias("node"), col("b").alias("target")),
        struct(col("b").alias("node"), col("a").alias("target")),
    )
    directed_edges = checkpoint(edges.select(inline(directions), "weight"))
    nodes = checkpoint(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    node_count = max(nodes.count(), 1)
    teleport = (1 - damping) / node_count

    # Zero-weight self-loops retain each node's previous score, avoiding a join to test convergence.
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(0).alias("weight")
    )
    directed_edges = directed_edges.unionByName(self_loops)
    not_converged = F.abs(col("score") - col("earlier_score")) > tolerance * teleport

    scores = nodes.withColumn("score", lit(1 / node_count))
    # The total (L1) change starts below 2 and shrinks by at least the damping factor per iteration.
    max_iterations = math.ceil(math.log(tolerance * teleport / 2, damping)) + 1
    for _ in range(0, max_iterations, CHECKPOINT_INTERVAL):
        for _ in range(CHECKPOINT_INTERVAL):
            scores = _step(directed_edges, scores, teleport, damping)
        scores = checkpoint(scores)
        if scores.filter(not_converged).isEmpty():
            break
    return scores.drop("earlier_score")
