"""Audit log of per-stage row counts, column counts and durations, collected while a job runs."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbflow.functions.evaluation import sum_by_provider
from kerbflow.storage import materialize_with_metrics

logger = logging.getLogger(__name__)

_STAGE_LOG_SCHEMA = pa.schema(
    {
        "provider": pa.string(),
        "stage_no": pa.int32(),
        "stage": pa.string(),
        "rows_in": pa.int64(),
        "rows_out": pa.int64(),
        "columns_in": pa.int32(),
        "columns_out": pa.int32(),
        "seconds": pa.float64(),
    }
)


@dataclass(frozen=True)
class _Stage:
    rows: Sequence[int]
    columns: int
    seconds: float
    source: "_Stage | None"


class StageLog:
    """Ordered log of stages with row counts per provider. The first entry is the job's input."""

    def __init__(self, providers: Sequence[str]) -> None:
        self.providers = list(providers)
        self._stages: dict[str, _Stage] = {}
        self._clock = time.monotonic()

    def lap(self) -> float:
        """Return the seconds elapsed since the last call, or since the log was created."""
        start_time, self._clock = self._clock, time.monotonic()
        return self._clock - start_time

    def record(
        self,
        name: str,
        row_counts: Sequence[int],
        num_columns: int,
        seconds: float,
        upstream: str | None = None,
    ) -> None:
        """Record a stage's output. Its input comes from `upstream`, by default the last stage."""
        source = self._stages.get(upstream or next(reversed(self._stages), ""))
        self._stages[name] = _Stage(row_counts, num_columns, seconds, source)
        if source:
            message = "%s: %d rows of %d columns became %d rows of %d columns in %.1f s"
            shapes = (sum(source.rows), source.columns, sum(row_counts), num_columns)
            logger.info(message, name, *shapes, seconds)

    def rows_out(self, name: str) -> int:
        """Return a stage's output row count across all providers."""
        return sum(self._stages[name].rows)

    def run(
        self, df: DataFrame, stages: Mapping[str, tuple[Column | int, int]]
    ) -> DataFrame:
        """Materialize `df` once and record the stages in that pass, all with the same duration.

        `stages` maps each stage name to a weight and a column count. The weight is the number of
        rows at that stage that one row of `df` represents.
        """
        metrics = {
            name: sum_by_provider(self.providers, lit(weight))
            for name, (weight, _) in stages.items()
        }
        materialized = materialize_with_metrics(df, **metrics)
        seconds = self.lap()
        for name, (_, num_columns) in stages.items():
            self.record(name, materialized.figures[name], num_columns, seconds)
        return materialized.rows

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per provider and stage, with input and output row and column counts."""
        rows = [
            (
                provider,
                stage_no,
                name,
                rows_in,
                rows_out,
                source.columns,
                stage.columns,
                stage.seconds,
            )
            for stage_no, (name, stage) in enumerate(self._stages.items())
            if (source := stage.source)
            for provider, rows_in, rows_out in zip(
                self.providers, source.rows, stage.rows, strict=True
            )
        ]
        records = [dict(zip(_STAGE_LOG_SCHEMA.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, _STAGE_LOG_SCHEMA))
