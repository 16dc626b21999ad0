"""A Parquet table partitioned by provider and UTC date, with atomic writes.

Each write adds a directory, called a piece, to every partition it touches:
`PATH/provider=P/date=D/piece=NAME/`. A piece either appends to its partition or supersedes all
earlier pieces. It becomes visible only once the write is committed to the table's journal, so a
crash never loses or duplicates rows. Always read through `DayTable`, which skips uncommitted and
superseded pieces. Only one writer at a time is supported.
"""

import posixpath
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from kerbflow import storage
from kerbflow.errors import UsageError
from kerbflow.functions.evaluation import evaluate_once
from kerbflow.journal import Journal
from kerbflow.operators.sizing import with_join_hint
from kerbflow.sinks.tables import partition_value

ROWS_PER_FILE = 1_000_000
_DAYS_PER_MERGE = 1_000
_JOURNAL = "_journal"
_ADDED = "added"
_REPLACED = "replaced"
_MERGED = "merged"


class DayPartition(NamedTuple):
    """The key of one table partition."""

    provider: str
    date: date


class _Piece(NamedTuple):
    write_no: int
    kind: str
    day: DayPartition
    path: str

    @classmethod
    def at(cls, path: str) -> "_Piece":
        provider, date_str, piece_name = map(partition_value, path.split("/")[-3:])
        write_no, kind, _ = piece_name.split("-")
        return cls(
            int(write_no),
            kind,
            DayPartition(provider, date.fromisoformat(date_str)),
            path,
        )


@dataclass(frozen=True)
class DayTable:
    """The table at `path`. `schema` includes `provider` and `date`; files are sorted by `order`."""

    spark: SparkSession
    path: str
    schema: StructType
    order: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "DayTable":
        """Open an existing table using the schema and sort order of its latest write."""
        state = Journal(spark, f"{path}/{_JOURNAL}").head()[1]
        if not state:
            raise UsageError(f"There is no table at {path}.")
        return cls(spark, path, StructType.fromDDL(state["schema"]), state["order"])

    @classmethod
    def all_under(cls, spark: SparkSession, parent_dir: str) -> list["DayTable"]:
        """Open all tables directly under `parent_dir`."""
        journal_paths = sorted(storage.glob_paths(spark, f"{parent_dir}/*/{_JOURNAL}"))
        return [cls.open(spark, posixpath.dirname(path)) for path in journal_paths]

    def days(self) -> list[DayPartition]:
        """List the committed partitions in sorted order."""
        return sorted(self._survey()[0])

    def read(self, days: Collection[DayPartition] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions, or of the whole table by default."""
        pieces = self._survey()[0]
        return self._read(pieces, pieces if days is None else days).select(
            *self.schema.names
        )

    def sizes(self) -> DataFrame:
        """Return the `rows` and `data_files` counts for each provider and date."""
        pieces = self._survey()[0]
        return _sizes(self._read(pieces, pieces))

    def notes(self) -> dict:
        """Return the commit metadata from the latest write that supplied `notes`."""
        return self._journal.head()[1].get("notes", {})

    def append(
        self, df: DataFrame, notes: dict | None = None, num_buckets: int = 1
    ) -> None:
        """Append rows to their partitions, even closed ones, without reading or listing existing data.

        Rows are hashed into `num_buckets` so that up to that many tasks can write one partition.
        """
        salted = df.withColumn(
            "_lane", pmod(F.hash("date", *self.order[:1]), lit(num_buckets))
        )
        with self._writing(_ADDED, notes) as piece_dir:
            self._write(
                salted.hint("rebalance", *DayPartition._fields, "_lane"), piece_dir
            )

    def replace(
        self, days: Collection[DayPartition], df: DataFrame, notes: dict | None = None
    ) -> None:
        """Overwrite the given partitions with `df`, whose rows must all belong to them."""
        pieces = self._survey()[0]
        with self._writing(_REPLACED, notes) as piece_dir:
            self._write(df.hint("rebalance", *DayPartition._fields), piece_dir)
            for day in pieces.keys() & set(days):
                storage.make_folder(
                    self.spark, f"{posixpath.dirname(pieces[day][0].path)}/{piece_dir}"
                )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[DayPartition]:
        """Compact closed partitions with more files than `rows_per_file` requires, and return them.

        A partition is closed once its provider has a later date. Old files are retained for
        in-flight readers until `remove_unused` is called.
        """
        pieces, compacted = self._survey()[0], []
        candidates = [
            day
            for day in _closed_days(sorted(pieces))
            if pieces[day][-1].kind != _MERGED
        ]
        for batch in batched(candidates, _DAYS_PER_MERGE):
            target_files = ceil(col("rows") / rows_per_file)
            fragmented = _sizes(self._read(pieces, batch)).filter(
                col("data_files") > target_files
            )
            file_counts = {
                DayPartition(*day): n
                for *day, n in fragmented.select(
                    *DayPartition._fields, target_files
                ).collect()
            }
            if file_counts:
                with self._writing(_MERGED) as piece_dir:
                    self._write(
                        self._one_task_per_file(
                            self._read(pieces, file_counts), file_counts
                        ),
                        piece_dir,
                    )
            compacted += sorted(file_counts)
        return compacted

    def unused(self) -> list[str]:
        """List the directories of superseded pieces and uncommitted writes."""
        return self._survey()[1]

    def remove_unused(self) -> list[str]:
        """Delete unused directories written by this process and return those left by earlier ones.

        Only the table's writer may call this, and only between writes.
        """
        return [
            path
            for path in self.unused()
            if not storage.remove_if_owned(self.spark, path)
        ]

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/{_JOURNAL}")

    @contextmanager
    def _writing(self, kind: str, notes: dict | None = None) -> Iterator[str]:
        """Yield the piece directory name for a new write and commit it on successful exit.

        The write is first journaled as void, so it stays invisible permanently if interrupted.
        """
        write_no, state = self._journal.head()
        state |= {"schema": self.schema.toNullable().toDDL(), "order": list(self.order)}
        self._journal.add(
            write_no, state | {"void": [*state.get("void", []), write_no]}
        )
        yield storage.generate_owned_name(f"piece={write_no:09d}-{kind}")
        self._journal.add(
            write_no + 1, state if notes is None else state | {"notes": notes}
        )

    def _write(self, df: DataFrame, piece_dir: str) -> None:
        # A plain literal would be optimized out of the sort, forcing the writer to sort again.
        piece_name = evaluate_once(lit(partition_value(piece_dir)))
        partition_columns = [*DayPartition._fields, "piece"]
        with_piece = df.select(*self.schema.names).withColumn("piece", piece_name)
        writer = with_piece.sortWithinPartitions(
            *partition_columns, *self.order
        ).write.partitionBy(*partition_columns)
        writer.option("maxRecordsPerFile", 0).parquet(self.path, "append")

    def _one_task_per_file(
        self, df: DataFrame, file_counts: dict[DayPartition, int]
    ) -> DataFrame:
        offsets = accumulate(file_counts.values(), initial=0)
        task_ranges = [
            {**day._asdict(), "_first": offset, "_files": file_counts[day]}
            for day, offset in zip(file_counts, offsets, strict=False)
        ]
        ranges_df = with_join_hint(
            self.spark.createDataFrame(pa.Table.from_pylist(task_ranges)),
            len(task_ranges),
        )
        task_id = col("_first") + pmod(xxhash64(*self.order), col("_files"))
        joined = df.join(ranges_df, list(DayPartition._fields))
        return joined.repartitionById(sum(file_counts.values()), task_id.cast("int"))

    def _survey(self) -> tuple[dict[DayPartition, list[_Piece]], list[str]]:
        """Return each partition's active pieces in write order, and the unused directories."""
        while True:
            journal_length, state = self._journal.head()
            paths = storage.glob_paths(
                self.spark, f"{self.path}/provider=*/date=*/piece=*"
            )
            # A concurrent compaction may have deleted pieces that are still active in this state.
            if self._journal.length() == journal_length:
                break
        active_pieces = defaultdict(list)
        void_writes = set(state.get("void", []))
        for piece in sorted(map(_Piece.at, paths)):
            if piece.write_no not in void_writes:
                active_pieces[piece.day] = (
                    [*active_pieces[piece.day], piece]
                    if piece.kind == _ADDED
                    else [piece]
                )
        active_paths = {
            piece.path for pieces in active_pieces.values() for piece in pieces
        }
        return dict(active_pieces), sorted(set(paths) - active_paths)

    def _read(
        self, pieces: dict[DayPartition, list[_Piece]], days: Iterable[DayPartition]
    ) -> DataFrame:
        paths = [piece.path for day in days for piece in pieces.get(day, [])]
        reader = self.spark.read.schema(self.schema)
        df = (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        # Partition paths can't distinguish an empty string from null, and provider is never null.
        return df.withColumn("_file", col("_metadata.file_path")).fillna("", "provider")


def _closed_days(days: Sequence[DayPartition]) -> list[DayPartition]:
    latest_dates = dict(days)
    return [day for day in days if day.date < latest_dates[day.provider]]


def _sizes(df: DataFrame) -> DataFrame:
    per_file = df.groupBy(*DayPartition._fields, "_file").count()
    aggregates = F.sum("count").alias("rows"), count("*").alias("data_files")
    return per_file.groupBy(*DayPartition._fields).agg(*aggregates)
