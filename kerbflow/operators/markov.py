"""Stationary distribution of a random walk on a weighted graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import keeps_only_result, materialize, materialize_with_metrics

# Iterate until the total (L1) error of the distribution is below this.
TOLERANCE = 1e-12
# Steps per query, after which visit counts are materialized and checked for convergence.
_STEPS_PER_TABLE = 8
# Roots of the degree-3 Chebyshev polynomial, rescaled to [0, 1].
_ROOTS = [(1 + math.cos(math.pi * (2 * k + 1) / 6)) / 2 for k in range(3)]


@keeps_only_result
def steady_state(
    links: DataFrame, follow: float, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the `departures` and stationary probability (`share`) per `walk` and `node`.

    `links` has a string `walk`, numeric endpoints `a` and `b`, and a positive integer `weight`.
    With probability `follow` (the damping factor), a step takes an outgoing edge chosen by weight.
    Otherwise, and always from a dangling node, it restarts at a uniformly random node of the walk.

    A node's share is proportional to its expected visits before the next restart, with one walker
    starting at every node. Visits are accumulated iteratively with one aggregation by node per
    step, so a large walk is distributed across all tasks.

    Between batches of steps, the last update is extrapolated to cancel slowly decaying errors
    (Chebyshev acceleration). If that doesn't converge, it falls back to plain iteration, which is
    guaranteed to.
    """
    node_key = ["walk", "node"]
    links = materialize(links)
    nodes = materialize(
        links.selectExpr("walk", "stack(2, a, weight, b, 0L) AS (node, weight)")
        .groupBy(*node_key)
        .agg(F.sum("weight").alias("departures"))
    )
    edge_probs = (
        links.withColumnRenamed("a", "node")
        .join(nodes, node_key)
        .select(
            *node_key, "b", (follow * col("weight") / col("departures")).alias("chance")
        )
    )
    # A self-loop with a null `chance` contributes the one walker that starts at each node.
    transitions = materialize_with_metrics(
        edge_probs.unionByName(nodes.selectExpr(*node_key, "node AS b"), True)
    )
    contribution = coalesce(col("visits") * col("chance"), lit(1.0))
    max_change = F.max(F.abs("gain") / greatest("visits", lit(1.0)))
    # Each batch leaves at most this fraction of the error, so its change bounds the error left.
    contraction = follow**_STEPS_PER_TABLE
    num_batches = math.ceil(math.log(tolerance * (1 - follow) / 4, contraction))
    visits = materialize_with_metrics(
        nodes.withColumns({"visits": lit(1.0), "gain": lit(0.0)})
    )
    for batch in range(2 * num_batches):
        # Cap the extrapolation, since a larger factor could amplify the error of a periodic walk.
        decay = (
            min(contraction * _ROOTS[batch % len(_ROOTS)], (1 - contraction) / 2)
            if batch < num_batches
            else 0
        )
        previous = visits
        extrapolated = col("visits") + col("gain") * decay / (1 - decay)
        current = initial = visits.rows.withColumn("visits", extrapolated)
        for _ in range(_STEPS_PER_TABLE):
            joined = current.join(
                with_join_hint(transitions.rows, transitions.count), node_key
            )
            by_target = joined.groupBy("walk", col("b").alias("node"))
            current = by_target.agg(F.sum(contribution).alias("visits"))
        before = initial.select(*node_key, "departures", col("visits").alias("before"))
        updated = current.join(before, node_key).withColumn(
            "gain", col("visits") - col("before")
        )
        visits = materialize_with_metrics(updated.drop("before"), change=max_change)
        previous.release()
        if 2 * (visits.figures["change"] or 0) * contraction <= tolerance * (
            1 - contraction
        ):
            break
    totals = visits.rows.groupBy("walk").agg(F.sum("visits").alias("total"))
    with_totals = visits.rows.join(totals, "walk")
    return with_totals.selectExpr(*node_key, "departures", "visits / total AS share")
