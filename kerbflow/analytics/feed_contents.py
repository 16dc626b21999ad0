"""Profile feed fields and extract those that are not part of the known schema."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
)

from kerbflow.functions.evaluation import lookup_provider_list
from kerbflow.operators.moves import (
    ROLES,
    find_moves,
    from_endpoints,
    number_moves,
    to_endpoints,
)
from kerbflow.operators.trips import TRIP_COLUMNS
from kerbflow.sinks.outputs import EXTRAS
from kerbflow.sources.feed_fields import leaf_fields
from kerbflow.sources.snapshots import KNOWN_FIELDS, entries_to_observations
from kerbflow.storage import materialize

# The order of a field's two columns in the trip file.
COLUMN_ROLES = ("end", "start")


def profile_fields(entries: DataFrame) -> DataFrame:
    """Compute entry, null and quoted counts and first/last seen times per provider and field.

    Feeds use few distinct schemas, so entries are counted by schema and only one sample of each is
    flattened.
    """
    schema_samples = materialize(
        entries.groupBy("provider", schema_of_variant("as_sent").alias("shape")).agg(
            any_value("as_sent").alias("as_sent"),
            count("*").alias("count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return (
        leaf_fields(schema_samples)
        .groupBy("provider", "field")
        .agg(
            F.sum("count").alias("entries"),
            expr("sum(IF(value IS NULL, count, 0)) AS nulls"),
            expr("sum(IF(quoted, count, 0)) AS quoted"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def extract_extra_field_values(entries: DataFrame) -> DataFrame:
    """Return the start and end string values of each extra field for each numbered move."""
    return _get_endpoint_values(
        number_moves(find_moves(entries_to_observations(entries), ["as_sent"]))
    )


def _get_endpoint_values(moves: DataFrame) -> DataFrame:
    extras = leaf_fields(
        to_endpoints(moves, ["provider", "trip_id", "bike_id"], ["as_sent"])
    )
    extras = extras.filter(~col("field").isin(KNOWN_FIELDS) & col("value").isNotNull())
    return from_endpoints(
        extras.drop("quoted"), ["provider", "trip_id", "field", "bike_id"]
    )


@dataclass(frozen=True)
class ExtraFields:
    """Extra `fields` and their trip file `columns`, for each provider that sends any.

    Each field has two columns named after it, prefixed with `extra_` as many times as needed to
    avoid a name collision.
    """

    fields: dict[str, list[str]]
    columns: dict[str, list[str]]

    @classmethod
    def of(cls, entries: DataFrame) -> "ExtraFields":
        """Build an instance from all the unknown fields in `entries`."""
        unknown_fields = profile_fields(entries).filter(
            ~col("field").isin(KNOWN_FIELDS)
        )
        fields = defaultdict(list)
        columns = defaultdict(list)
        used_names = defaultdict(lambda: set(TRIP_COLUMNS))
        for provider, field in sorted(
            unknown_fields.select("provider", "field").collect()
        ):
            base_name = field
            while f"{base_name}_end".casefold() in used_names[provider]:
                base_name = f"extra_{base_name}"
            used_names[provider].add(f"{base_name}_end".casefold())
            fields[provider].append(field)
            columns[provider] += [f"{base_name}_{role}" for role in COLUMN_ROLES]
        return cls(dict(fields), dict(columns))

    def attach(self, trips: DataFrame) -> DataFrame:
        """Return the standard trip columns and an `EXTRAS` map built from `as_sent` payloads."""
        endpoint_values = array(*(f"value_{role}" for role in COLUMN_ROLES))
        values_by_field = map_from_entries(
            collect_list(struct("field", endpoint_values))
        ).alias("sent")
        trip_key = ["provider", "trip_id"]
        null_pair = lit([None, None]).cast("array<string>")
        field_names = lookup_provider_list(self.fields)
        value_pairs = transform(
            field_names, lambda name: coalesce(try_element_at("sent", name), null_pair)
        )
        extras = map_from_arrays(
            lookup_provider_list(self.columns), flatten(value_pairs)
        ).alias(EXTRAS)
        trip_values = (
            _get_endpoint_values(trips).groupBy(*trip_key).agg(values_by_field)
        )
        return trips.join(trip_values, trip_key, "left").select(*TRIP_COLUMNS, extras)

    def unfold(self, trips: DataFrame) -> DataFrame:
        """Explode `EXTRAS` to one row per trip and provider `field`, with start and end values."""
        exploded = trips.withColumn(EXTRAS, map_values(EXTRAS)).select(
            "*",
            posexplode(lookup_provider_list(self.fields)).alias("field_no", "field"),
        )
        value_cols = {
            f"value_{role}": get(EXTRAS, 2 * col("field_no") + COLUMN_ROLES.index(role))
            for role in ROLES
        }
        return exploded.withColumns(value_cols).drop(EXTRAS, "field_no")
