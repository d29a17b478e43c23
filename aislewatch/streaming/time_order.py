"""Run batch operators on a stream over consecutive closed event-time windows.

One query ingests messages into a `ReorderBuffer`. Whenever it catches up with the source, the
watermark advances and each consumer receives the messages of the newly closed window. Consumers
persist the state they need from earlier windows as small tables.

This reuses the batch operators, which distribute a high-volume robot's data across many tasks.
Results are independent of micro-batch boundaries and of the order in which a backlog is read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aislewatch.functions.numeric import MAX_LONG
from aislewatch.session import run_concurrently
from aislewatch.sources.storage import Storage
from aislewatch.sources.tables import write_once
from aislewatch.streaming.journal import Journal
from aislewatch.streaming.runner import (
    DEFAULT_INTERVAL,
    StreamRunner,
    Until,
    Write,
    await_all,
)
from aislewatch.streaming.waiting_room import ReorderBuffer, is_on_time

# Opens a message stream. With `bounded=False`, each micro-batch reads all available data.
Source = Callable[..., DataFrame]


@dataclass(frozen=True)
class EventTimeWindow:
    """A window of `messages` with `event_ts` in `[start, end)`, including late messages.

    A retried window has the same messages and `label`.
    """

    messages: DataFrame
    start: int
    end: int
    label: str
    lateness_ms: int
    memory_dir: str
    earlier_memory_dirs: Sequence[str]

    @property
    def on_time(self) -> DataFrame:
        return self.messages.filter(is_on_time(self.lateness_ms))

    @property
    def is_last(self) -> bool:
        return self.end == MAX_LONG

    def recall(self, name: str, schema: StructType) -> DataFrame | None:
        """Load the state retained from earlier windows, or return None for the first window."""
        if not self.earlier_memory_dirs:
            return None
        reader = self.messages.sparkSession.read.schema(schema)
        return reader.parquet(
            *(f"{state_dir}/{name}" for state_dir in self.earlier_memory_dirs)
        )

    def remember(self, name: str, state_df: DataFrame) -> None:
        if not self.is_last:
            write_once(state_df, f"{self.memory_dir}/{name}")


@dataclass(frozen=True)
class WindowConsumer:
    """A consumer that processes each event-time window once, in order.

    Attributes:
        interval: Trigger interval at which a live job checks for a new window.
        max_lateness_ms: Allowed lateness for this consumer, if lower than the job's.
        memory_ms: State retention. State is kept for the previous window and for windows that
            ended at most this long before it did.
    """

    name: str
    handle: Callable[[EventTimeWindow], None]
    interval: str = DEFAULT_INTERVAL
    max_lateness_ms: int = MAX_LONG
    memory_ms: int = 0


def follow_in_time_order(
    source: Source,
    columns: Sequence[str],
    followers: Sequence[WindowConsumer],
    runner: StreamRunner,
    *on_arrival: Write,
    interval: str = "2 seconds",
) -> list[StreamingQuery]:
    """Ingest the backlog in bounded micro-batches, then continue streaming or finish.

    The consumers in `followers` receive the given `columns`. The `on_arrival` writers receive each
    full micro-batch immediately, every `interval`. Returns the active queries, or an empty list if
    the job is not live.
    """
    backlog_df = source(bounded=True)
    spark = backlog_df.sparkSession
    offsets = [_ConsumerOffset(spark, runner, consumer) for consumer in followers]
    lateness_limits_ms = [offset.lateness_ms for offset in offsets]
    buffer = ReorderBuffer(
        spark, runner, backlog_df.select(*columns).schema, lateness_limits_ms
    )

    def evict_consumed_messages() -> None:
        buffer.forget_before(min(offset.position for offset in offsets))

    backlog_runner = replace(runner, until=Until.CAUGHT_UP)
    await_all([backlog_runner.start("intake", backlog_df, *on_arrival, buffer.admit)])
    buffer.note_caught_up(for_good=runner.until == Until.END)
    if runner.until != Until.STOPPED:
        run_concurrently(
            spark, [lambda offset=offset: offset.advance(buffer) for offset in offsets]
        )
        evict_consumed_messages()
        return []

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        buffer.admit(batch_df, label)
        buffer.note_caught_up()
        evict_consumed_messages()

    def start_consumer(offset: _ConsumerOffset) -> StreamingQuery:
        """Start a dedicated query for the consumer, so a slow consumer never blocks another."""
        ticks_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        name = f"{offset.follower.name}-ticks"
        interval = offset.follower.interval
        return runner.start(
            name, ticks_df, lambda *_: offset.advance(buffer), interval=interval
        )

    ingest_query = runner.start(
        "intake", source(bounded=False), *on_arrival, ingest_batch, interval=interval
    )
    return [ingest_query, *map(start_consumer, offsets)]


class _ConsumerOffset:
    """Tracks a consumer's progress, checkpointing each window's end before processing it."""

    def __init__(
        self, spark: SparkSession, runner: StreamRunner, consumer: WindowConsumer
    ):
        self.follower = consumer
        self.lateness_ms = min(runner.lateness_ms, consumer.max_lateness_ms)
        self._label = runner.labeller(spark, consumer.name)
        self._storage = Storage(spark)
        self._folder = f"{runner.checkpoint_dir}/{consumer.name}"
        self._journal = Journal(spark, f"{self._folder}/cursor")
        self._made = set()
        # The (id, end) of each retained completed window, and the end of the pending window, if any.
        self._done, self._begun = self._journal.read(default=[[], None])

    @property
    def position(self) -> int:
        return self._done[-1][1] if self._done else -MAX_LONG

    def advance(self, buffer: ReorderBuffer) -> None:
        if self._begun is not None:
            self._handle(buffer, self._begun)
        if (read_until := buffer.read_until) is not None:
            watermark = (
                read_until if read_until == MAX_LONG else read_until - self.lateness_ms
            )
            if watermark > self.position:
                self._save(self._done, watermark)
                self._made.add(self._next_number)
                self._handle(buffer, watermark)

    def _handle(self, buffer: ReorderBuffer, end: int) -> None:
        window_id = self._next_number
        window = EventTimeWindow(
            messages=buffer.between(self.position, end),
            start=self.position,
            end=end,
            label=self._label(window_id),
            lateness_ms=self.lateness_ms,
            memory_dir=self._memory_dir(window_id),
            earlier_memory_dirs=[
                self._memory_dir(previous_id) for previous_id, _ in self._done
            ],
        )
        self.follower.handle(window)
        completed_windows = [*self._done, (window_id, end)]
        self._save(
            [
                entry
                for entry in completed_windows
                if entry[1] >= end - self.follower.memory_ms
            ],
            None,
        )
        for expired_id in self._made - {retained_id for retained_id, _ in self._done}:
            self._storage.remove(self._memory_dir(expired_id))
            self._made.remove(expired_id)

    def _save(self, completed_windows: list, pending_end: int | None) -> None:
        self._journal.write([completed_windows, pending_end])
        self._done, self._begun = completed_windows, pending_end

    @property
    def _next_number(self) -> int:
        return self._done[-1][0] + 1 if self._done else 0

    def _memory_dir(self, window_id: int) -> str:
        return f"{self._folder}/memory/{window_id:010d}"
