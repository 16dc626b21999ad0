"""Community detection on a weighted, undirected graph by greedy modularity optimization.

As in the Louvain method (Blondel et al., 2008), individual nodes move to a better community, and
then whole communities merge. Each step is a join and an aggregation over all nodes at once, so
neither the algorithm nor its result depends on the size of the graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, struct, when, xxhash64

from kerbflow.operators.components import (
    symmetrize_edges,
    connected_components,
    relabel,
)
from kerbflow.storage import keeps_only_result, materialize, materialize_with_metrics

# Stop moving nodes once an iteration improves modularity by less than this.
MIN_MODULARITY_GAIN = 0.001
# One in N nodes may move per iteration. N increases when simultaneous moves cancel each other out.
_MOVE_SAMPLING_DIVISORS = (2, 4)


def find_communities(links: DataFrame, initial_labels: DataFrame) -> DataFrame:
    """Return each linked `node` with its `degree` and community `label` (a member node's id).

    `links` has distinct numeric endpoints `a` and `b` and a positive `weight`. `initial_labels`
    assigns every node a starting `label`. The result's modularity is at least that of the initial
    assignment, each community is connected, and no pairwise merge would increase modularity.
    """
    graph = materialize_with_metrics(
        symmetrize_edges(links).groupBy("a", "b").agg(F.sum("weight").alias("weight")),
        weight=F.sum("weight"),
    )
    ties = graph.rows
    total = float(graph.figures["weight"] or 1)
    members = materialize(_degrees(ties).join(initial_labels, "node"))
    members = _merge_communities(ties, _move_nodes(ties, members, total), total)
    members = _move_nodes(ties, members, total)
    # Splitting a community into its connected components can only increase modularity.
    endpoints = ties.selectExpr("a", "b", "a AS home_a", "b AS home_b").filter("a < b")
    internal_edges = relabel(
        relabel(endpoints, "home_a", members), "home_b", members
    ).filter("home_a = home_b")
    components = connected_components(internal_edges.select("a", "b"))
    members = materialize(
        relabel(members.withColumn("label", col("node")), "label", components)
    )
    return _merge_communities(ties, members, total)


def _degrees(ties: DataFrame) -> DataFrame:
    return ties.groupBy(col("a").alias("node")).agg(F.sum("weight").alias("degree"))


def _with_best_community(
    ties: DataFrame, members: DataFrame, total: float
) -> DataFrame:
    """Add each node's highest-gain community (`preferred`) and modularity contribution (`part`)."""
    community_edges = relabel(ties, "b", members).selectExpr(
        "a AS node", "b AS target", "weight"
    )
    sizes = members.groupBy(col("label").alias("target")).agg(
        F.sum("degree").alias("size")
    )
    weight = col("weight")
    degree = col("degree")
    is_current = col("target") == col("label")
    gain = weight - degree / total * (
        col("size") - when(is_current, degree).otherwise(0)
    )
    contribution = (weight - degree / total * col("size")) / total
    return (
        community_edges.union(members.selectExpr("node", "label", "0L"))
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
        .join(sizes, "target")
        .join(members, "node")
        .groupBy("node", "degree", "label")
        .agg(
            F.max(struct(gain, is_current, "target"))["target"].alias("preferred"),
            F.sum(when(is_current, contribution)).alias("part"),
        )
    )


def _move_nodes(ties: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """Move nodes to their best community in batches, keeping only batches that raise modularity."""
    best = materialize_with_metrics(
        _with_best_community(ties, members, total), value=F.sum("part")
    )
    iterations = count()
    for num_batches in _MOVE_SAMPLING_DIVISORS:
        gain = MIN_MODULARITY_GAIN
        while best.count and gain >= MIN_MODULARITY_GAIN:
            # Cycle through all batches before reseeding the hash, so every node gets to move.
            seed, batch = divmod(next(iterations), num_batches)
            in_batch = pmod(xxhash64("node", lit(seed)), lit(num_batches)) == batch
            label = (
                when(in_batch, col("preferred")).otherwise(col("label")).alias("label")
            )
            moved = best.rows.select("node", "degree", label)
            candidate = materialize_with_metrics(
                _with_best_community(ties, moved, total), value=F.sum("part")
            )
            gain = round(candidate.figures["value"] - best.figures["value"], 12)
            best, discarded = (candidate, best) if gain > 0 else (best, candidate)
            discarded.release()
    return best.rows.select("node", "degree", "label")


@keeps_only_result
def _merge_communities(ties: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """Merge mutually best pairs of communities in parallel until no merge improves modularity."""
    merges = members
    while True:
        by_community_pair = relabel(relabel(ties, "a", merges), "b", merges).groupBy(
            "a", "b"
        )
        ties = materialize(by_community_pair.agg(F.sum("weight").alias("weight")))
        pairs = materialize_with_metrics(_best_pairs(ties, total))
        if not pairs.count:
            return members
        members = relabel(members, "label", pairs.rows)
        merges = pairs.rows


def _best_pairs(ties: DataFrame, total: float) -> DataFrame:
    """Return pairs of nodes that are each other's highest-gain merge, as `node` and `label`."""
    degrees = _degrees(ties)
    gain = col("weight") - col("degree_a") / total * col("degree_b")
    pair = struct(col("b").alias("node"), col("a").alias("label"))
    return (
        ties.join(degrees.toDF("a", "degree_a"), "a")
        .join(degrees.toDF("b", "degree_b"), "b")
        .filter((col("a") < col("b")) & (gain > 0))
        .withColumn("offer", struct(gain, xxhash64(pair), pair.alias("pair")))
        .withColumn("community", explode(array("a", "b")))
        .groupBy("community")
        .agg(F.max("offer")["pair"].alias("pair"))
        .groupBy("pair")
        .count()
        .filter(col("count") == 2)
        .select("pair.*")
    )
