"""Column expressions that avoid redundant computation."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode_outer,
    from_json,
    lit,
    try_element_at,
    when,
)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator, for use as the only one in a `select` or `withColumn`.

    Predicate pushdown inlines a regular column's expression into the filter, so an expensive parse
    or formula would be evaluated twice. The optimizer doesn't inline generator output.
    """
    return explode_outer(array(value))


def sum_by_provider(providers: Sequence[str], amount: Column) -> Column:
    """Sum `amount` into an array of totals in `providers` order, usable as an observed metric."""
    provider_amounts = (
        when(F.col("provider") == name, amount.cast("bigint")) for name in providers
    )
    return array(*(coalesce(F.sum(col), lit(0)) for col in provider_amounts)).cast(
        "array<bigint>"
    )


def lookup_provider_list(lists_by_provider: Mapping[str, Sequence[str]]) -> Column:
    """Look up the list for each row's provider. The map is one literal, regardless of its size."""
    lookup = from_json(lit(json.dumps(lists_by_provider)), "map<string, array<string>>")
    return try_element_at(lookup, F.col("provider"))
