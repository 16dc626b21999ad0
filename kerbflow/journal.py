"""A commit log of numbered JSON entries that tells readers which data is committed.

Bulk data is first staged in a new folder that readers ignore, then committed by atomically writing
one small entry. Entries are immutable and their folder is never listed, so a long history adds
almost no overhead.
"""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from kerbflow import storage


def entry_file_name(number: int) -> str:
    """Return the file name for an entry number."""
    return f"{number:012d}.json"


@dataclass(frozen=True)
class Journal:
    """An append-only log of entries in a folder, numbered consecutively from 0."""

    spark: SparkSession
    folder: str

    def length(self) -> int:
        """Return the number of entries, found by exponential search."""
        count, step = 0, 1
        while self._has(count + step - 1):
            count, step = count + step, 2 * step
        while step := step // 2:
            count += step * self._has(count + step - 1)
        return count

    def entry(self, number: int) -> dict:
        """Read an entry, or return an empty dict if `number` is negative."""
        return (
            json.loads(storage.read_text(self.spark, self._path(number)))
            if number >= 0
            else {}
        )

    def head(self) -> tuple[int, dict]:
        """Return the next entry number and the latest entry."""
        length = self.length()
        return length, self.entry(length - 1)

    def add(self, number: int, entry: dict) -> None:
        """Append the next entry. Raises `FileExistsError` if a concurrent writer added it first."""
        storage.create_text_atomically(
            self.spark, self._path(number), json.dumps(entry, sort_keys=True)
        )

    def _has(self, number: int) -> bool:
        return storage.exists(self.spark, self._path(number))

    def _path(self, number: int) -> str:
        return f"{self.folder}/{entry_file_name(number)}"
