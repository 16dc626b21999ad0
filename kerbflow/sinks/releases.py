"""Versioned releases of each provider's outputs, published atomically.

Each attempt writes to new folders, `ROOT/provider=P/release=NAME/output=OUTPUT/`. Once all outputs
are written, a single entry in the journal `ROOT/_releases` commits it as the current release of all
its providers. The latest entry lists every provider's current release. Older ones remain readable.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbflow import storage
from kerbflow.errors import UsageError
from kerbflow.journal import Journal
from kerbflow.sinks.outputs import OutputFolder
from kerbflow.sinks.tables import partition_value


@dataclass(frozen=True)
class Release:
    """A provider's `number`-th release, with its own and the previous release's journal entry."""

    provider: str
    number: int
    name: str
    entry_no: int
    previous_entry_no: int | None


class ReleaseStore:
    """Reads and commits the releases stored under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._journal = Journal(spark, f"{root}/_releases")

    def current(self, providers: Iterable[str] | None = None) -> list[Release]:
        """Return each provider's latest release, if any. Reuse the result for consistent reads."""
        latest = self._journal.head()[1].get("current", {})
        names = latest.keys() if providers is None else latest.keys() & set(providers)
        return [Release(**latest[name]) for name in sorted(names)]

    def history(self, provider: str) -> Iterator[Release]:
        """Yield a provider's releases, newest first."""
        for release in self.current([provider]):
            yield release
            while (entry_no := release.previous_entry_no) is not None:
                release = Release(**self._journal.entry(entry_no)["current"][provider])
                yield release

    def read_each(
        self, output: str, releases: Iterable[Release]
    ) -> Iterator[DataFrame]:
        """Yield an output of the given releases as one DataFrame per run, as schemas may differ."""
        providers_by_run = defaultdict(list)
        for release in releases:
            providers_by_run[release.entry_no, release.name].append(release.provider)
        for (entry_no, name), providers in providers_by_run.items():
            for part in self._journal.entry(entry_no)["outputs"].get(output, []):
                if selected_providers := sorted(
                    set(part["providers"]) & set(providers)
                ):
                    folder = OutputFolder(
                        self._spark, self._root, selected_providers, name
                    )
                    yield folder.read(output, StructType.fromDDL(part["schema"]))

    def read(self, output: str, releases: Iterable[Release] | None = None) -> DataFrame:
        """Union an output across the given releases, which default to the current ones."""
        dfs = list(
            self.read_each(output, self.current() if releases is None else releases)
        )
        if not dfs:
            raise UsageError(f"None of these releases has an output {output!r}.")
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def begin(self, providers: Sequence[str]) -> OutputFolder:
        """Return the output folder for a new attempt, invisible to readers until `commit`."""
        name = storage.generate_owned_name(f"release={datetime.now(UTC):%Y%m%dT%H%M%S}")
        return OutputFolder(self._spark, self._root, providers, partition_value(name))

    def commit(
        self, name: str, written: Iterable[tuple[str, Sequence[str], StructType]]
    ) -> None:
        """Publish an attempt as the current release. `written` has (output, providers, schema)."""
        outputs, providers = defaultdict(list), set()
        for output, output_providers, schema in written:
            outputs[output].append(
                {
                    "providers": [*output_providers],
                    "schema": schema.toNullable().toDDL(),
                }
            )
            providers.update(output_providers)
        while True:
            entry_no, latest_entry = self._journal.head()
            current = latest_entry.get("current", {})
            current |= {
                p: asdict(_next_release(current.get(p), p, name, entry_no))
                for p in providers
            }
            # Retry if a concurrent run for other providers has claimed this entry number.
            with suppress(FileExistsError):
                return self._journal.add(
                    entry_no, {"current": current, "outputs": outputs}
                )

    def unused(self, keep_last: int = 2) -> list[str]:
        """List folders of uncommitted attempts and of all but each provider's latest releases."""
        if keep_last < 1:
            raise UsageError("The current release must be kept.")
        retained = {
            (release.provider, release.name)
            for latest in self.current()
            for release in islice(self.history(latest.provider), keep_last)
        }
        folders = storage.glob_paths(self._spark, f"{self._root}/provider=*/release=*")
        return [
            f
            for f in folders
            if tuple(map(partition_value, f.split("/")[-2:])) not in retained
        ]


def _next_release(
    previous: Mapping | None, provider: str, name: str, entry_no: int
) -> Release:
    if previous is None:
        return Release(provider, 1, name, entry_no, None)
    return Release(
        provider, previous["number"] + 1, name, entry_no, previous["entry_no"]
    )
