"""Tests for atomic publishing and incremental refresh."""

import csv
import json
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from kerbflow.operators.moves import find_moves, drop_stationary_observations
from kerbflow.plans.sql import build_sql
from kerbflow.plans.warehouse import Warehouse
from tests.support import assert_same_rows

EARLY_CUTOFF = datetime(2023, 5, 17)


def test_dropping_stationary_observations_preserves_moves(spark, odd_dir):
    observations = Warehouse(spark, odd_dir).observations()
    filtered_df = drop_stationary_observations(observations, ["battery"])
    assert filtered_df.count() < observations.count()
    assert_same_rows(
        *(find_moves(df, ["battery"]).toArrow() for df in (filtered_df, observations))
    )
