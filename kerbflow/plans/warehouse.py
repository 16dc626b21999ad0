"""Input table access and the shared transformations from sightings to trips."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbflow.analytics.roads import RoadNetwork
from kerbflow.functions.clock import datetime_to_millis, millis_to_timestamp
from kerbflow.operators.moves import find_moves, number_moves
from kerbflow.operators.sizing import repartition_if_small
from kerbflow.operators.trips import (
    attach_lines,
    attach_routes,
    classify,
    measure,
    filter_within_fence,
)
from kerbflow.operators.zones import ZoneIndex, index_zones
from kerbflow.session import run_concurrently
from kerbflow.sources.layers import layer_polygons, read_layer_files
from kerbflow.sources.sightings import to_observations
from kerbflow.sources.snapshots import parse_snapshots, explode_snapshot_entries
from kerbflow.sources.weather import read_weather_csv, aggregate_daily_weather
from kerbflow.storage import exists, materialize


@dataclass(frozen=True)
class Warehouse:
    """Access to the `NAME.parquet` tables under `data_dir`. See the README for their schemas."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table. Map layers and weather fall back to raw files if Parquet is absent."""
        path = f"{self.data_dir}/{name}.parquet"
        if name == "map_layers" and not exists(self.spark, path):
            return read_layer_files(self.spark, self.data_dir)
        if name == "daily_weather" and not exists(self.spark, path):
            return read_weather_csv(self.spark, f"{self.data_dir}/{name}.csv")
        return self.spark.read.parquet(path)

    def stored_files(self, before: datetime | None = None) -> DataFrame:
        """Return the collected feed files, optionally only those stored before a UTC cutoff."""
        feed_files = self.table("feed_files")
        if before is None:
            return feed_files
        return feed_files.filter(
            col("stored_at") < millis_to_timestamp(lit(datetime_to_millis(before)))
        )

    def snapshots(self) -> DataFrame:
        """Parse and validate the collected feed files."""
        return parse_snapshots(
            repartition_if_small(self.table("feed_files")), self.table("providers")
        )

    def entries(self) -> DataFrame:
        """Return the vehicle entries from valid snapshots."""
        return explode_snapshot_entries(self.snapshots())

    def observations(self) -> DataFrame:
        """Return the archived sightings as typed observations."""
        return to_observations(self.table("sightings"))

    def polygons(self) -> DataFrame:
        """Return the polygons of all map layers."""
        return layer_polygons(self.table("map_layers"))

    def zones(self, *zone_kinds: str) -> ZoneIndex:
        """Build a spatial index for tagging points with the given zone kinds."""
        return index_zones(self.polygons(), *zone_kinds)

    def weather(self) -> DataFrame:
        """Return daily wind, precipitation and temperature."""
        return aggregate_daily_weather(self.table("daily_weather"))

    def responses(self) -> DataFrame:
        """Read the external router's response log."""
        return self.table("route_responses")

    def roads(self, *profiles: str) -> RoadNetwork:
        """Load the road network for the given travel profiles, with landmarks if precomputed."""
        nodes = self.table("road_nodes")
        edges = self.table("road_edges")
        has_landmarks = exists(self.spark, f"{self.data_dir}/road_landmarks.parquet")
        landmarks = self.table("road_landmarks") if has_landmarks else None
        return RoadNetwork(nodes, edges, profiles, landmarks=landmarks)

    def moves(self, *extra_columns: str, numbered: bool = True) -> DataFrame:
        """Materialize all moves in the archive. Numbering is optional because it requires a sort."""
        moves = find_moves(self.observations(), extra_columns)
        return number_moves(moves) if numbered else materialize(moves)

    def moves_and_zones(
        self, *zone_kinds: str, numbered: bool = True
    ) -> tuple[DataFrame, ZoneIndex]:
        """Concurrently build the moves (with battery levels) and the geofence and zone index."""
        moves, zone_index = run_concurrently(
            self.spark,
            lambda: self.moves("battery", numbered=numbered),
            lambda: self.zones("inside", *zone_kinds),
        )
        return moves, zone_index

    def trips(self, *zone_kinds: str, numbered: bool = True) -> DataFrame:
        """Return classified moves inside the geofence, with both endpoints tagged by zone."""
        return classify(
            filter_within_fence(*self.moves_and_zones(*zone_kinds, numbered=numbered))
        )

    def measured_trips(self, *zone_kinds: str, numbered: bool = True) -> DataFrame:
        """Return `trips` with routed distance, time and speed."""
        return measure(
            attach_routes(self.trips(*zone_kinds, numbered=numbered), self.responses())
        )

    def trips_with_lines(self, numbered: bool = True) -> DataFrame:
        """Return the `trips` that have a route geometry, attached as `line`."""
        return attach_lines(self.trips(numbered=numbered), self.responses())
