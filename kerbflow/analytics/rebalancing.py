"""Nightly rebalancing plans that restore each fleet's distribution from before the day's trips."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, when

from kerbflow.analytics.demand import AREA_CELLS_PER_DEGREE
from kerbflow.functions.clock import millis_to_date
from kerbflow.functions.geo import cartesian_metres, great_circle_metres, grid_cell
from kerbflow.operators.moves import to_endpoints
from kerbflow.operators.transport import solve_min_cost_transport
from kerbflow.operators.trips import of_type

_NIGHT_KEY = ["provider", "date"]
_PLAN_SCHEMA = """provider string, date date, x_from bigint, y_from bigint, x_to bigint, y_to bigint,
    vehicles bigint"""


def plan_nightly_moves(
    trips: DataFrame, cells_per_degree: int = AREA_CELLS_PER_DEGREE
) -> DataFrame:
    """Plan the `vehicles` to move between cells per provider and UTC day, minimizing total distance.

    Trips are first aggregated to a net surplus per cell, so each night's transportation problem has
    at most one row per service region cell, regardless of trip volume. One task solves it exactly.
    """

    def cell_centre(cell_column: str) -> Column:
        return (col(cell_column) + 0.5) / cells_per_degree

    rides = trips.filter(of_type("trip", "short_trip")).withColumn(
        "date", millis_to_date("millis_start")
    )
    surpluses = (
        to_endpoints(rides, _NIGHT_KEY, ["lat", "lon"])
        .select(*_NIGHT_KEY, "role", inline(array(grid_cell(cells_per_degree))))
        .groupBy(*_NIGHT_KEY, "cell_x", "cell_y")
        .agg(F.sum(when(col("role") == "end", 1).otherwise(-1)).alias("surplus"))
        .filter("surplus != 0")
        .withColumn(
            "point",
            array(*cartesian_metres(cell_centre("cell_y"), cell_centre("cell_x"))),
        )
    )
    # Groups are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    num_partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plans = (
        surpluses.repartition(num_partitions, *_NIGHT_KEY)
        .groupBy(*_NIGHT_KEY)
        .applyInArrow(_plan_night, _PLAN_SCHEMA)
    )
    endpoint_coords = map(cell_centre, ("y_from", "x_from", "y_to", "x_to"))
    return plans.withColumn("metres", great_circle_metres(*endpoint_coords))


def _plan_night(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([("cell_x", "ascending"), ("cell_y", "ascending")])
    surplus = cells["surplus"].to_numpy()
    points = cells["point"].combine_chunks().flatten().to_numpy().reshape(-1, 3)
    points = points / np.linalg.norm(points[0])
    # Randomizing the source order reduces how often the solver has to reroute earlier flows.
    supply_indices = np.random.default_rng(0).permutation(np.flatnonzero(surplus > 0))
    demand_indices = np.flatnonzero(surplus < 0)
    sink_points = points[demand_indices].T.copy()

    def compute_angular_costs(source: int) -> np.ndarray:
        chords = np.sqrt(
            np.square(sink_points - points[supply_indices[source], :, None]).sum(axis=0)
        )
        return np.arcsin(np.minimum(chords / 2, 1))

    plan = solve_min_cost_transport(
        surplus[supply_indices], -surplus[demand_indices], compute_angular_costs
    )
    source, sink, vehicles = np.array(plan).T.copy()
    from_cells = cells.take(supply_indices[source])
    to_cells = cells.take(demand_indices[sink])
    columns = {name: from_cells[name] for name in _NIGHT_KEY}
    for name, table in (("from", from_cells), ("to", to_cells)):
        columns |= {f"x_{name}": table["cell_x"], f"y_{name}": table["cell_y"]}
    return pa.table({**columns, "vehicles": vehicles})
