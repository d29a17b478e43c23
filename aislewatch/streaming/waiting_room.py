"""Buffer messages on shared storage until no earlier message can still arrive on time."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when
from pyspark.sql.types import StructType

from aislewatch.functions.columns import any_of
from aislewatch.functions.numeric import HOUR_MS, MAX_LONG, elapsed, floor_to
from aislewatch.schemas import LONG, record
from aislewatch.session import create_local_df, union_all
from aislewatch.sources.storage import Storage
from aislewatch.sources.tables import write_once
from aislewatch.streaming.journal import Journal
from aislewatch.streaming.runner import StreamRunner

# A message is early if clock skew puts its event time more than this far ahead of its arrival time.
MAX_LEAD_MS = 60_000

log = logging.getLogger(__name__)


class LateDataError(RuntimeError):
    """On-time messages arrived after the results for their event time had been published."""


@dataclass(frozen=True)
class _BufferState:
    """Persisted buffer state. `batches` maps each retained batch to its latest arrival time."""

    batches: dict[str, int] = field(default_factory=dict)
    last_label: str | None = None
    read_until: int | None = None


def is_on_time(lateness_ms: int, time_col: str = "ts") -> Column:
    return elapsed(time_col, "received_ts") <= lateness_ms


class ReorderBuffer:
    """A buffer of recent messages, with `event_ts` set to `ts`, or to the arrival time if late.

    Batches are immutable. The watermark follows arrival times, so one robot's fast clock cannot
    make other robots' messages late. Early messages are partitioned by event hour, and each
    partition is read only once that hour is reached.

    Args:
        schema: The columns to store, including `received_ts`, `ts` and `robot_id`.
        latenesses_ms: The allowed lateness for each consumer of the buffer.
    """

    def __init__(
        self,
        spark: SparkSession,
        runner: StreamRunner,
        schema: StructType,
        latenesses_ms: Sequence[int],
    ):
        self._spark = spark
        self._runner = runner
        self._latenesses_ms = latenesses_ms
        self._schema = record(schema, event_ts=LONG)
        self._storage = Storage(spark)
        self._folder = f"{runner.checkpoint_dir}/waiting"
        self._written = set()
        self._journal = Journal(spark, f"{self._folder}/ledger")
        self._ledger = _BufferState(**self._journal.read(default={}))

    @property
    def read_until(self) -> int | None:
        """The watermark: all earlier arrivals are ingested. `MAX_LONG` once the input has ended."""
        return self._ledger.read_until

    def admit(self, batch_df: DataFrame, label: str) -> None:
        """Store a batch without advancing the watermark, since unread input may be older."""
        if label == self._ledger.last_label:
            return
        event_ts = when(is_on_time(self._runner.lateness_ms), col("ts"))
        events_df = batch_df.withColumn("event_ts", coalesce(event_ts, "received_ts"))
        if write_once(events_df.select(self._schema.names), self._batch_path(label)):
            self._written.add(label)
        stored_df = self._read([self._batch_path(label)])
        is_straggler = self._is_straggler()
        latest_ts, n_early, n_stragglers, oldest_straggler_ts = stored_df.agg(
            coalesce(F.max("received_ts"), lit(-MAX_LONG)),
            count_if(_is_early()),
            count_if(is_straggler),
            F.min(when(is_straggler, col("received_ts"))),
        ).first()
        if n_stragglers:
            self._object_to_stragglers(n_stragglers, oldest_straggler_ts)
        if n_early:
            self._set_aside(stored_df.filter(_is_early()), label)
        self._save(batches=self._ledger.batches | {label: latest_ts}, last_label=label)

    def note_caught_up(self, *, for_good: bool = False) -> None:
        """Advance the watermark once the source has no unread input."""
        slack_ms = self._runner.arrival_slack_ms
        watermarks = [
            ts - slack_ms for ts in self._ledger.batches.values() if ts > -MAX_LONG
        ]
        watermarks += [] if self.read_until is None else [self.read_until]
        self._save(read_until=MAX_LONG if for_good else max(watermarks, default=None))

    def between(self, start: int, end: int) -> DataFrame:
        """Return messages with `event_ts` in `[start, end)`. An `end` of `MAX_LONG` is inclusive."""
        batch_paths = [
            self._batch_path(label)
            for label, latest_ts in self._ledger.batches.items()
            if latest_ts + MAX_LEAD_MS >= start
        ]
        early_paths = [
            f"{self._folder}/early/{name}"
            for name in self._storage.names_in(f"{self._folder}/early")
            if start - HOUR_MS < int(name.removeprefix("due_hour=")) < end
        ]
        dfs = [
            self._read(batch_paths).filter(~_is_early()),
            *([self._read(early_paths)] if early_paths else []),
        ]
        return union_all(dfs).filter(
            col("event_ts").between(start, end - (end < MAX_LONG))
        )

    def forget_before(self, cutoff_ts: int) -> None:
        """Evict expired batches from the state, and delete the files of those this run wrote."""
        batches = self._ledger.batches
        if expired := {
            label for label, ts in batches.items() if ts + MAX_LEAD_MS < cutoff_ts
        }:
            self._save(
                batches={label: batches[label] for label in batches.keys() - expired}
            )
        for label in expired & self._written:
            self._storage.remove(self._batch_path(label))
        self._written -= expired

    def _is_straggler(self) -> Column:
        if self.read_until is None:
            return lit(False)
        return col("robot_id").isNotNull() & any_of(
            is_on_time(lateness, "event_ts")
            & (col("event_ts") < self.read_until - lateness)
            for lateness in set(self._latenesses_ms)
        )

    def _object_to_stragglers(self, n_stragglers: int, oldest_ts: int) -> None:
        hint = f"they needed {self.read_until - oldest_ts} ms more arrival slack"
        if self.read_until == MAX_LONG:
            hint = "this checkpoint's input has ended, so they need a new one"
        message = (
            f"{n_stragglers} on-time messages came after their time was closed; {hint}"
        )
        if not self._runner.skip_stragglers:
            raise LateDataError(f"{message}. To go on without them, skip stragglers.")
        log.warning("skipped: %s", message)

    def _set_aside(self, early_df: DataFrame, label: str) -> None:
        partition_cols = {
            "due_hour": floor_to("event_ts", HOUR_MS),
            "batch": lit(label),
        }
        writer = early_df.withColumns(partition_cols).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{self._folder}/early", "overwrite", list(partition_cols))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _save(self, **changes: object) -> None:
        """Persist the updated state before making it visible to other threads."""
        state = replace(self._ledger, **changes)
        self._journal.write(asdict(state))
        self._ledger = state

    def _batch_path(self, label: str) -> str:
        return f"{self._folder}/batches/{label}"


def _is_early() -> Column:
    return elapsed("received_ts", "event_ts") > MAX_LEAD_MS
