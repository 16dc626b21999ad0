"""Test that DayTable writes are atomic and that compaction preserves all rows."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from kerbflow import storage
from kerbflow.journal import Journal
from kerbflow.sinks.day_table import DayPartition, DayTable
from tests.support import make_df, collect_sorted

SCHEMA = "provider string, date date, n bigint"
SPECIAL_CHARS_NAME = "a/b, [c]%"
MONDAY, TUESDAY, WEDNESDAY = (date(2023, 5, day) for day in (15, 16, 17))


class TableFixture:
    """A DayTable paired with its expected rows."""

    def __init__(self, spark, folder):
        self.folder, self.rows = folder, []
        self.table = DayTable(spark, str(folder), StructType.fromDDL(SCHEMA), ["n"])

    def append(self, *partitions: tuple, count: int = 10) -> None:
        rows = [
            (*partition, len(self.rows) + n // 2)
            for partition in partitions
            for n in range(count)
        ]
        self.table.append(
            make_df(self.table.spark, rows, SCHEMA), {"rows": len(self.rows + rows)}
        )
        self.rows = sorted(self.rows + rows)

    def files(self, day: date) -> set:
        return set(self.folder.glob(f"provider=a*/date={day}/*/*.parquet"))

    def is_whole(self) -> bool:
        reader = DayTable.open(self.table.spark, self.table.path)
        return collect_sorted(reader.read()) == self.rows and reader.notes() == {
            "rows": len(self.rows)
        }


@pytest.fixture
def filled(spark, tmp_path):
    fixture = TableFixture(spark, tmp_path)
    assert fixture.table.read().isEmpty() and fixture.table.compact() == []
    fixture.append((SPECIAL_CHARS_NAME, TUESDAY))
    for _ in range(3):
        fixture.append(
            (SPECIAL_CHARS_NAME, MONDAY),
            (SPECIAL_CHARS_NAME, WEDNESDAY),
            ("", MONDAY),
            ("007", MONDAY),
        )
    return fixture


def stop_before_commit(patch) -> None:
    original_add = Journal.add

    def interrupt_on_commit(journal, version, entry):
        if version not in entry.get("void", []):
            raise KeyboardInterrupt
        original_add(journal, version, entry)

    patch.setattr(Journal, "add", interrupt_on_commit)


def test_compacts_only_closed_partitions_with_too_many_files(filled):
    table = filled.table
    snapshot_df = filled.table.read()
    untouched_files = filled.files(TUESDAY), filled.files(WEDNESDAY)
    assert table.compact(rows_per_file=20) == [DayPartition(SPECIAL_CHARS_NAME, MONDAY)]
    assert filled.is_whole() and collect_sorted(snapshot_df) == filled.rows
    assert table.remove_unused() == [] and filled.is_whole()
    assert len(filled.files(MONDAY)) == 2 and table.compact(rows_per_file=20) == []

    filled.append((SPECIAL_CHARS_NAME, MONDAY), count=1)
    assert filled.is_whole() and table.compact() == [
        DayPartition(SPECIAL_CHARS_NAME, MONDAY)
    ]
    table.remove_unused()
    assert filled.is_whole() and (SPECIAL_CHARS_NAME, MONDAY, 31, 1) in collect_sorted(
        table.sizes()
    )
    assert (filled.files(TUESDAY), filled.files(WEDNESDAY)) == untouched_files


def test_uncommitted_writes_are_never_visible(filled, monkeypatch):
    for write in (
        filled.table.compact,
        lambda: filled.append((SPECIAL_CHARS_NAME, date(2024, 1, 1))),
    ):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            stop_before_commit(patch)
            write()
        assert filled.is_whole()
    filled.append((SPECIAL_CHARS_NAME, MONDAY))
    assert filled.is_whole() and len(filled.table.unused()) == 2
    assert (
        filled.table.compact() == [DayPartition(SPECIAL_CHARS_NAME, MONDAY)]
        and filled.is_whole()
    )


def test_unused_files_from_previous_process_are_reported_but_not_deleted(
    filled, monkeypatch
):
    monkeypatch.setattr(storage, "_own_names", set())
    filled.table.compact()
    assert len(filled.table.remove_unused()) == 3 and len(filled.files(MONDAY)) == 4
    assert filled.is_whole()


def test_replace_clears_partitions_with_no_new_rows(spark, filled):
    partitions = [
        DayPartition(SPECIAL_CHARS_NAME, MONDAY),
        DayPartition("", MONDAY),
        DayPartition("new", MONDAY),
    ]
    filled.rows = [
        ("", MONDAY, -1),
        *(row for row in filled.rows if row[:2] not in partitions),
    ]
    filled.table.replace(
        partitions, make_df(spark, filled.rows[:1], SCHEMA), {"rows": len(filled.rows)}
    )
    assert filled.is_whole()
