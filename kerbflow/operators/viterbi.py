"""Distributed Viterbi decoding: minimum-cost paths through hidden Markov models of any length."""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    inline,
    inline_outer,
    sort_array,
    struct,
)

from kerbflow.operators.ranking import first_per_group
from kerbflow.storage import materialize_with_metrics

# Penalty for continuing from a state other than the one just reached.
JUMP_COST = 1_000
BLOCK_STAGES = 128

_STEP_COLUMNS = ("stage", "source", "target", "cost")
_CHAIN_ARROW_TYPE = pa.struct(
    {
        "source": "int64",
        "target": "int64",
        "cost": "float64",
        "picks": pa.list_(pa.int64()),
    }
)
_CHAINS_SQL_TYPE = (
    "array<struct<source: bigint, target: bigint, cost: double, picks: array<bigint>>>"
)


def min_cost_chains(
    steps: DataFrame, model_key: Sequence[str], block_stages: int = BLOCK_STAGES
) -> DataFrame:
    """Return the chain with the lowest total `cost` for each `model_key`, one step per `stage`.

    A step is a transition from state `source` to `target`, and stages are zero-based. Each block of
    stages is solved for the best chain between every pair of states. Those chains become the steps
    of a shorter model that is solved recursively, so no task holds more than one block.

    Each chain includes its selected steps, so the others are neither stored nor read again. Input
    that is already partitioned by `model_key` is not shuffled.
    """
    step = struct(*_STEP_COLUMNS, *steps.drop(*model_key, *_STEP_COLUMNS).columns)
    solve = arrow_udf(_block_chains, _CHAINS_SQL_TYPE)
    chains = materialize_with_metrics(
        steps.groupBy(*model_key, expr(f"stage div {block_stages:d}").alias("stage"))
        .agg(sort_array(collect_list(step)).alias("steps"))
        .select(
            "*",
            inline_outer(solve("stage", *(f"steps.{name}" for name in _STEP_COLUMNS))),
        )
        .selectExpr(
            *model_key,
            *_STEP_COLUMNS,
            "transform(picks, place -> steps[place]) AS picks",
        ),
        last=F.max("stage"),
    )
    if chains.figures["last"]:
        best_chains = min_cost_chains(chains.rows, model_key, block_stages)
    else:
        best_chains = first_per_group(chains.rows, model_key, ["cost", "target"])
    return best_chains.select(*model_key, inline("picks")).select(*steps.columns)


def _block_chains(numbers: pa.Array, *fields: pa.Array) -> pa.Array:
    blocks = zip(
        *(field.to_numpy(zero_copy_only=False) for field in fields), strict=True
    )
    chains_by_block = []
    for block_no, block in zip(numbers.to_pylist(), blocks, strict=True):
        steps = list(
            zip(
                *(values.tolist() for values in block),
                range(len(block[0])),
                strict=True,
            )
        )
        # The first block has no predecessor, so it can start from any state.
        starts = (
            sorted({step[1] for step in steps if step[0] == steps[0][0]})
            if block_no
            else [None]
        )
        chains_by_block.append(
            [chain for start in starts for chain in _viterbi(steps, start)]
        )
    return pa.array(chains_by_block, pa.list_(_CHAIN_ARROW_TYPE))


def _viterbi(steps: list[tuple], start: int | None) -> Iterator[tuple]:
    """Yield the minimum-cost chain from `start` (any state if None) to each final state."""
    # Map each state to its minimum cost and a linked list of backpointers to the steps taken.
    best = {start: (0.0, ())}
    via_jump = (0.0 if start is None else math.inf, ())
    for _, stage_steps in groupby(steps, key=lambda step: step[0]):
        prev_best, best = best, {}
        for _, source, target, cost, step_index in stage_steps:
            prev_cost, backpointers = min(
                prev_best.get(source, via_jump), via_jump, key=_cost
            )
            if prev_cost + cost < _cost(best.get(target, (math.inf,))):
                best[target] = (prev_cost + cost, (step_index, backpointers))
        min_cost, backpointers = min(best.values(), key=_cost)
        via_jump = (min_cost + JUMP_COST, backpointers)
    for target, (cost, backpointers) in best.items():
        step_indices = []
        while backpointers:
            step_index, backpointers = backpointers
            step_indices.append(step_index)
        yield start, target, cost, step_indices


def _cost(chain: tuple) -> float:
    return chain[0]
