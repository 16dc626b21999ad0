"""Connected components of graphs given as edge lists with numeric node ids `a` and `b`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from kerbflow.storage import keeps_only_result, materialize, materialize_with_metrics


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    other_cols = links.drop("a", "b").columns
    return links.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *other_cols
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each `node` in `column` with its `label`, leaving unmatched nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_label"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def contract_graph(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels and drop self-loops."""
    return relabel(relabel(links, "a", labels), "b", labels).filter("a != b")


@keeps_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked `node` with its component's representative node as `label`.

    Each iteration merges every node into a neighbour chosen by hash. This shrinks any graph by a
    roughly constant factor, so even a chain of n nodes takes about log n iterations.
    """
    remaining = materialize_with_metrics(links)
    merges = []
    while remaining.count or not merges:
        candidates = symmetrize_edges(remaining.rows).selectExpr(
            "a AS node", "explode(array(a, b)) AS pick"
        )
        parent = min_by("pick", xxhash64("pick", lit(len(merges))))
        parents = materialize(candidates.groupBy("node").agg(parent.alias("label")))
        merges.append(relabel(parents, "label", parents))
        previous = remaining
        remaining = materialize_with_metrics(
            contract_graph(remaining.rows, merges[-1]).distinct()
        )
        previous.release()
    labels = merges.pop()
    while merges:
        labels = relabel(merges.pop(), "label", labels)
    return labels


def strong_components(links: DataFrame) -> DataFrame:
    """Label each `node` with its strongly connected component, for edges from `a` to `b`.

    Bidirectional edges are contracted first, which removes most of a street network. In the
    remainder, a node whose minimum upstream and downstream nodes are equal belongs to that node's
    component. An edge whose endpoints differ in either minimum is not within any component.
    """
    pairs = links.groupBy(
        least("a", "b").alias("low"), greatest("a", "b").alias("high")
    )
    two_way = pairs.agg((F.min("a") != F.max("a")).alias("two_way")).filter("two_way")
    labels = symmetrize_edges(links).selectExpr("a AS node", "a AS label").distinct()
    two_way_labels = connected_components(two_way.selectExpr("low AS a", "high AS b"))
    labels = relabel(labels, "label", two_way_labels)
    remaining = materialize_with_metrics(
        contract_graph(links, two_way_labels).distinct()
    )
    while remaining.count:
        minima = _min_reachable_nodes(remaining.rows)
        resolved = minima.filter("upstream = downstream").selectExpr(
            "node", "upstream.node AS label"
        )
        labels = materialize(relabel(labels, "label", resolved))
        unresolved = minima.filter("upstream != downstream")
        remaining = materialize_with_metrics(
            remaining.rows.join(unresolved.withColumnRenamed("node", "a"), "a")
            .join(
                unresolved.withColumnRenamed("node", "b"),
                ["b", "upstream", "downstream"],
            )
            .select("a", "b")
        )
    return labels


@keeps_only_result
def _min_reachable_nodes(links: DataFrame) -> DataFrame:
    """Find the lowest-hash node `upstream` and `downstream` of each `node`, including itself."""
    hops = links.selectExpr("stack(2, true, a, b, false, b, a) AS (forward, via, node)")
    ranked = struct(xxhash64("node").alias("rank"), "node")
    minima = materialize(
        symmetrize_edges(links)
        .selectExpr("a AS node")
        .distinct()
        .select(
            explode(lit([True, False])).alias("forward"), "node", ranked.alias("least")
        )
    )
    while True:
        # Pointer jumping: each node also reads from its current minimum, which doubles its reach.
        sources = hops.unionByName(
            minima.selectExpr("forward", "least.node AS via", "node")
        )
        messages = sources.join(
            minima.withColumnRenamed("node", "via"), ["forward", "via"]
        )
        updated = materialize_with_metrics(
            minima.withColumn("before", col("least"))
            .unionByName(messages.drop("via"), allowMissingColumns=True)
            .groupBy("forward", "node")
            .agg(F.min("least").alias("least"), F.min("before").alias("before")),
            changes=count_if(col("least") != col("before")),
        )
        minima = updated.rows.drop("before")
        if not updated.figures["changes"]:
            return minima.groupBy("node").agg(
                F.min(when(col("forward"), col("least"))).alias("upstream"),
                F.min(when(~col("forward"), col("least"))).alias("downstream"),
            )
