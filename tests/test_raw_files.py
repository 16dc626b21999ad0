"""Tests for raw file storage: arbitrary paths, parallel listing and exactly-once change logging."""

import os

import pytest
from pyspark.sql import functions as F

from kerbflow.journal import Journal
from tests.support import make_df


def offer(spark, bodies_by_path: dict):
    return make_df(spark, bodies_by_path.items(), "file_path string, body string")


def test_journal_finds_head_and_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, f"{tmp_path}/journal")
    for entry_number in range(20):
        assert journal.head() == (
            entry_number,
            {"n": entry_number - 1} if entry_number else {},
        )
        journal.add(entry_number, {"n": entry_number})
    with pytest.raises(FileExistsError):
        journal.add(19, {})
    assert journal.entry(19) == {"n": 19} and not list(tmp_path.glob("journal/_*"))
