"""Day-by-day simulation of a reorder-point policy, executed within Spark tasks on chunks of positions.

Arrivals depend on earlier stock and stock depends on earlier arrivals, so window functions cannot express this
recurrence. A *run* is one position under one policy. Runs are independent, so each day is one vectorized step over
all runs in a chunk. Days are offsets from the start of the period. `shelfline.operators.backtest` prepares the input
and computes costs from the output.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfline.operators.day_blocks import BLOCK_DAYS
from shelfline.session import register_module_by_value

register_module_by_value(__name__)

# Limit on the cells (days x runs) held in memory at once, regardless of Spark's batch size.
_CHUNK_CELLS = 1_000_000


class Trace(NamedTuple):
    """End-of-day simulation state as arrays of shape (days, runs)."""

    on_hand: np.ndarray
    lost: np.ndarray
    placed: np.ndarray
    due: np.ndarray


class TraceView(NamedTuple):
    """An output projection of a trace: the Spark schema of its columns and the function that builds them."""

    schema: str
    columns: Callable[[pa.RecordBatch, Trace], dict[str, pa.Array]]


def replay(
    batches: Iterable[pa.RecordBatch],
    days: int,
    carried: Sequence[str],
    view: TraceView,
) -> Iterator[pa.RecordBatch]:
    """Simulate the `runs` of each position row, yielding batches with one row per run.

    The output contains the pass-through columns listed in `carried`, followed by the columns built by `view`.
    """
    for batch in batches:
        max_runs_per_position = batch["runs"].value_lengths().to_numpy().max(initial=1)
        chunk_rows = max(1, _CHUNK_CELLS // (days * max_runs_per_position))
        for offset in range(0, batch.num_rows, chunk_rows):
            chunk = batch.slice(offset, chunk_rows)
            runs, position_indices = pa.RecordBatch.from_struct_array(
                chunk["runs"].flatten()
            ), _list_parent_indices(chunk["runs"])
            demand = _to_daily_matrix(chunk["units_sold"], days).take(
                position_indices, axis=1
            )
            delay = _build_delay_matrix(chunk, days)
            delay = (
                0
                if delay is None
                else delay.take(position_indices, axis=1) * np.asarray(runs["delayed"])
            )
            columns = {name: runs[name] for name in carried} | view.columns(
                runs, _simulate_runs(runs, demand, delay)
            )
            yield pa.RecordBatch.from_pydict(columns)


def _list_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )


def _to_daily_matrix(block_lists: pa.ListArray, days: int) -> np.ndarray:
    """Expand lists of (first_day, daily sums) blocks into a dense (days, positions) matrix, filling gaps with 0."""
    blocks = block_lists.flatten()
    sums = (
        blocks.field("sums").flatten().fill_null(0).to_numpy().reshape(-1, BLOCK_DAYS)
    )
    block_indices, day_offsets = np.nonzero(sums)
    matrix = np.zeros((days, len(block_lists)), dtype=np.int64)
    matrix[
        blocks.field("first_day").to_numpy()[block_indices] + day_offsets,
        _list_parent_indices(block_lists)[block_indices],
    ] = sums[block_indices, day_offsets]
    return matrix


def _build_delay_matrix(chunk: pa.RecordBatch, days: int) -> np.ndarray | None:
    """Build a (days, positions) matrix of order delays, or return None if the chunk has no daily or weekly delays."""
    if "delay_days" in chunk.schema.names:
        return _to_daily_matrix(chunk["delay_days"], days)
    if "slow_weeks" not in chunk.schema.names:
        return None
    weeks = chunk["slow_weeks"].flatten()
    matrix = np.zeros((days, chunk.num_rows), dtype=np.int64)
    # Clip the indices because the first and last weeks may extend beyond the period.
    day_indices = np.clip(
        weeks.field("monday").to_numpy() + np.arange(7)[:, None], 0, days - 1
    )
    matrix[day_indices, _list_parent_indices(chunk["slow_weeks"])] = weeks.field(
        "delay_days"
    ).to_numpy()
    return matrix


def _simulate_runs(
    runs: pa.RecordBatch, demand: np.ndarray, delay: np.ndarray | int
) -> Trace:
    stock, reorder_point, order_units, lead_days, halt_first, halt_last = (
        runs[name].to_numpy().astype(np.int64)
        for name in (
            "opening_units",
            "reorder_point",
            "order_units",
            "lead_days",
            "halt_first",
            "halt_last",
        )
    )
    days = len(demand)

    # Precompute the arrival day for every possible order day.
    arrival_day = np.arange(days)[:, None] + np.maximum(lead_days + delay, 1)
    arrival_day = np.where(
        (arrival_day >= halt_first) & (arrival_day <= halt_last),
        halt_last + 1,
        arrival_day,
    )

    balance = np.empty_like(demand)
    due_by_day = np.empty_like(demand)
    order_placed = np.empty(demand.shape, dtype=bool)
    due_day = np.full(runs.num_rows, -1)
    for day in range(days):
        balance[day] = stock + order_units * (due_day == day) - demand[day]
        stock = np.maximum(balance[day], 0)
        order_placed[day] = (stock <= reorder_point) & (due_day <= day)
        due_day = due_by_day[day] = np.where(
            order_placed[day], arrival_day[day], due_day
        )
    return Trace(
        np.maximum(balance, 0), np.maximum(-balance, 0), order_placed, due_by_day
    )


def _build_list_array(lengths: np.ndarray, **fields: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _build_daily_columns(runs: pa.RecordBatch, trace: Trace) -> dict[str, pa.Array]:
    days = len(trace.due)
    order_units = runs["order_units"].to_numpy()
    metrics = {
        "units_on_hand": trace.on_hand,
        "units_on_order": order_units * (trace.due > np.arange(days)[:, None]),
        "units_ordered": order_units * trace.placed,
        "lost_units": trace.lost,
    }
    return {
        "days": _build_list_array(
            np.full(runs.num_rows, days),
            **{name: matrix.T.ravel() for name, matrix in metrics.items()},
        )
    }


def _build_order_columns(runs: pa.RecordBatch, trace: Trace) -> dict[str, pa.Array]:
    run_indices, order_days = np.nonzero(trace.placed.T)
    return {
        "orders": _build_list_array(
            trace.placed.sum(axis=0),
            order_day=order_days,
            due_day=trace.due[order_days, run_indices],
        )
    }


def _build_total_columns(runs: pa.RecordBatch, trace: Trace) -> dict[str, pa.Array]:
    metrics = {
        "stockout_days": trace.on_hand == 0,
        "lost_units": trace.lost,
        "unit_days": trace.on_hand,
        "num_orders": trace.placed,
    }
    return {
        name: pa.array(matrix.sum(axis=0, dtype=np.int64))
        for name, matrix in metrics.items()
    }


DAYS = TraceView(
    "days array<struct<units_on_hand: bigint, units_on_order: bigint, units_ordered: bigint, lost_units: bigint>>",
    _build_daily_columns,
)
ORDERS = TraceView(
    "orders array<struct<order_day: bigint, due_day: bigint>>", _build_order_columns
)
TOTALS = TraceView(
    "stockout_days bigint, lost_units bigint, unit_days bigint, num_orders bigint",
    _build_total_columns,
)
