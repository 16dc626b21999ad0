"""Parking hub placement by k-means clustering of drop-off points in Web Mercator metres."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, element_at, floor, lit, max_by, struct

from kerbflow.functions.geo import mercator_x, mercator_y
from kerbflow.models.fitting import feature_vector
from kerbflow.operators.trips import of_type
from kerbflow.storage import materialize, materialize_with_metrics

# Initialization aggregates the drop-offs in each grid cell of this size into one weighted point.
_COARSE_CELL_M = 100


def place_hubs(
    trips: DataFrame, count: int = 20, tolerance: float = 0.005
) -> DataFrame:
    """Return up to `count` hubs, numbered by `x` and `y`, with `trips` and squared distance `cost`.

    Most iterations run on a coarse grid. Exact iterations over all drop-offs follow until the next
    one would reduce the cost by at most the fraction `tolerance`.
    """
    dropoffs = materialize(
        trips.filter(of_type("trip")).select(
            mercator_x(col("lon_end")).alias("end_x"),
            mercator_y(col("lat_end")).alias("end_y"),
        )
    )
    hubs = _initial_hubs(dropoffs, count)
    while True:
        hub_stats = materialize(_aggregate_by_nearest_hub(dropoffs, sorted(hubs)))
        clusters = hub_stats.orderBy(desc("cost"), "hub").collect()
        # Reseed empty clusters at the farthest points of the highest-cost clusters.
        farthest = [tuple(cluster.farthest) for cluster in clusters if cluster.cost]
        reseeded = farthest[: count - len(clusters)]
        new_hubs = {(c.x + c.pull_x, c.y + c.pull_y) for c in clusters}.union(reseeded)
        cost_reduction = sum(c.trips * (c.pull_x**2 + c.pull_y**2) for c in clusters)
        all_in_use = len(clusters) == len(hubs) and not reseeded
        converged = new_hubs == hubs or cost_reduction <= tolerance * sum(
            c.cost for c in clusters
        )
        if not clusters or (all_in_use and converged):
            return hub_stats.select("hub", "x", "y", "trips", "cost")
        hubs = new_hubs


def _initial_hubs(dropoffs: DataFrame, count: int) -> set[tuple[float, float]]:
    centres = [
        ((floor(col(f"end_{axis}") / _COARSE_CELL_M) + 0.5) * _COARSE_CELL_M).alias(
            axis
        )
        for axis in "xy"
    ]
    cells = materialize_with_metrics(
        dropoffs.groupBy(*centres).count().sortWithinPartitions("x", "y")
    )
    if min(cells.count, count) < 2:
        return {(0.0, 0.0)}
    k_means = KMeans(k=count, weightCol="count", maxIter=15, seed=1)
    model = k_means.fit(
        cells.rows.select("count", feature_vector([col("x"), col("y")]))
    )
    return {(float(x), float(y)) for x, y in model.clusterCenters()}


def _aggregate_by_nearest_hub(
    dropoffs: DataFrame, hubs: list[tuple[float, float]]
) -> DataFrame:
    """Aggregate drop-offs by nearest hub; `pull_x` and `pull_y` are the hub-to-centroid offset."""
    costs = ", ".join(
        f"pow(end_x - ({x!r}D), 2) + pow(end_y - ({y!r}D), 2)" for x, y in hubs
    )
    xs, ys = (lit(list(axis)) for axis in zip(*hubs, strict=True))
    return (
        dropoffs.selectExpr("*", f"array({costs}) AS costs")
        .selectExpr(
            "*", "array_min(costs) AS cost", "int(array_position(costs, cost)) AS hub"
        )
        .withColumns({"x": element_at(xs, col("hub")), "y": element_at(ys, col("hub"))})
        .groupBy("hub", "x", "y")
        .agg(
            F.count("*").alias("trips"),
            F.sum("cost").alias("cost"),
            avg(col("end_x") - col("x")).alias("pull_x"),
            avg(col("end_y") - col("y")).alias("pull_y"),
            struct(*(max_by(c, "cost").alias(c) for c in ("end_x", "end_y"))).alias(
                "farthest"
            ),
        )
    )
