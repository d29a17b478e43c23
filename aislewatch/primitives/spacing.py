"""Greedy downsampling: select a row, then the first row at least a minimum gap later, and so on.

Each selection depends on the previous one, but no task scans a key's full history:

1. Group the rows into time blocks. A block's entry (its first selected row) can only be one of
   its first few rows. A transition table maps each possible entry to the next eligible time, the
   earliest at which a row after the block can be selected.
2. Scan these small tables in order per key to resolve each block's actual entry.
3. Downsample each block independently, starting from its entry.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

from aislewatch.functions.columns import is_true
from aislewatch.functions.numeric import floor_to
from aislewatch.primitives.staging import as_lookup, materialize

# A block holds at most one row per millisecond, which bounds its size.
BLOCK_MS = 300_000
BLOCK_COLUMN = "block"

_EARLIEST = np.iinfo(np.int64).min
_LATEST = np.iinfo(np.int64).max


def with_block_id(df: DataFrame, time_col: str) -> DataFrame:
    """Add `BLOCK_COLUMN`. Pre-partitioning by it avoids a shuffle in `downsample_by_min_gap`."""
    return df.withColumn(BLOCK_COLUMN, floor_to(time_col, BLOCK_MS))


def downsample_by_min_gap(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_ms: int,
    forced: Column | None = None,
    phases: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Greedily select rows at least `gap_ms` apart per key. The result includes `BLOCK_COLUMN`.

    Keys and times must be non-null, with at most one row per key and millisecond. A row matching
    `forced` is always selected, and the next gap is measured from it. `phases` gives each row's
    start and end phase; a row is also forced if its start phase differs from the previous row's
    end phase.
    """
    if not 0 < gap_ms <= BLOCK_MS:
        raise ValueError(f"the gap must be between 1 and {BLOCK_MS} ms")
    block_rows = df if BLOCK_COLUMN in df.columns else with_block_id(df, time_col)
    blocks = _collect_block_rows(block_rows, keys, time_col, forced, phases)
    udf_args = col("rows")[time_col], col("rows.is_forced"), lit(gap_ms)
    transition_udf = pandas_udf(
        _build_transition_tables, "open_until array<long>, ready_after array<long>"
    )
    # The blocks are used twice, so materialize them to avoid recomputing the upstream plan.
    blocks = materialize(blocks.withColumn("table", transition_udf(*udf_args)))

    prev_end_phase = lag("ends").over(Window.partitionBy(*keys).orderBy(BLOCK_COLUMN))
    is_new_phase = is_true(col("begins") != prev_end_phase).alias("new_phase")
    block_entries = (
        blocks.select(*keys, BLOCK_COLUMN, "table.*", "begins", "ends")
        .repartition(*keys)
        .select(*keys, BLOCK_COLUMN, "open_until", "ready_after", is_new_phase)
        .sortWithinPartitions(*keys, BLOCK_COLUMN)
        .mapInPandas(
            lambda batches: _resolve_block_entries(batches, list(keys)),
            blocks.select(*keys, BLOCK_COLUMN, lit(0).alias("entry")).schema,
        )
    )

    select_indices_udf = pandas_udf(_select_block_indices, "array<int>")
    return (
        blocks.join(as_lookup(block_entries), [*keys, BLOCK_COLUMN])
        .withColumn("taken", select_indices_udf(*udf_args, col("entry")))
        .select(
            *keys,
            BLOCK_COLUMN,
            inline(transform("taken", lambda index: get("rows", index))),
        )
        .select(block_rows.columns)
    )


def _collect_block_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forced: Column | None,
    phases: tuple[Column, Column] | None,
) -> DataFrame:
    """Collect each block's sorted `rows`, start phase (`begins`) and end phase (`ends`)."""
    is_forced = lit(False) if forced is None else forced
    start_phase, end_phase = phases or (lit(0), lit(0))
    if phases:
        block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(time_col)
        is_forced |= is_true(start_phase != lag(end_phase).over(block_window))
    value_columns = [
        name for name in df.columns if name not in (*keys, time_col, BLOCK_COLUMN)
    ]
    return (
        df.withColumn("is_forced", is_forced)
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(
            sort_array(
                collect_list(struct(time_col, "is_forced", *value_columns))
            ).alias("rows"),
            min_by(start_phase, time_col).alias("begins"),
            max_by(end_phase, time_col).alias("ends"),
        )
    )


def _select_indices(
    times: np.ndarray, forced: np.ndarray, gap: int, position: int
) -> list[int]:
    """Return the greedily selected indices into ascending `times`, starting at `position`."""
    successors = _successor_indices(times, forced, gap).tolist()
    selected = []
    while position < len(successors):
        selected.append(position)
        position = successors[position]
    return selected


def _successor_indices(times: np.ndarray, forced: np.ndarray, gap: int) -> np.ndarray:
    """Return the index of the next row to select after each row, or `len(times)` if none."""
    forced_indices = np.append(np.flatnonzero(forced), len(times))
    offsets = times - times[0]
    return np.minimum(
        np.searchsorted(offsets, offsets + gap), forced_indices[np.cumsum(forced)]
    )


def _build_transition_table(
    times: np.ndarray, forced: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the latest incoming and the resulting outgoing eligible time per possible entry."""
    successors = _successor_indices(times, forced, gap)
    last_selected = np.where(successors < len(times), successors, np.arange(len(times)))
    for _ in range(len(times).bit_length()):
        last_selected = last_selected[last_selected]
    entry_slice = slice(successors[0] + 1)
    ready_after = np.minimum(times[last_selected[entry_slice]], _LATEST - gap) + gap
    return np.where(forced[entry_slice], _LATEST, times[entry_slice]), ready_after


def _build_transition_tables(
    times: pd.Series, forced: pd.Series, gap: pd.Series
) -> pd.DataFrame:
    tables = map(_build_transition_table, times, forced, gap)
    return pd.DataFrame(tables, columns=["open_until", "ready_after"])


def _resolve_block_entries(
    batches: Iterator[pd.DataFrame], keys: list[str]
) -> Iterator[pd.DataFrame]:
    current_key, next_eligible_ts = None, _EARLIEST
    for batch in batches:
        entry_indices = []
        batch_keys = batch[keys].itertuples(index=False, name=None)
        blocks = zip(batch_keys, batch.new_phase, batch.open_until, batch.ready_after)
        for key, is_new_phase, open_until, ready_after in blocks:
            if key != current_key or is_new_phase:
                current_key, next_eligible_ts = key, _EARLIEST
            entry_index = np.searchsorted(
                np.maximum.accumulate(open_until), next_eligible_ts
            )
            if entry_index < len(ready_after):
                next_eligible_ts = ready_after[entry_index]
            entry_indices.append(entry_index)
        yield batch[[*keys, BLOCK_COLUMN]].assign(entry=entry_indices)


def _select_block_indices(
    times: pd.Series, forced: pd.Series, gap: pd.Series, entry: pd.Series
) -> pd.Series:
    return pd.Series(map(_select_indices, times, forced, gap, entry))
