"""A table of each robot's current state, kept up to date from the fleet_state stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislewatch import schemas
from aislewatch.functions.robots import has_robot_id
from aislewatch.operators.fleet import exclude_decommissioned, latest_per_robot
from aislewatch.operators.messages import decode
from aislewatch.sources.tables import read_table
from aislewatch.sources.topics import Topics
from aislewatch.sources.versioned import VersionedTable
from aislewatch.streaming.runner import StreamRunner
from aislewatch.vocabulary import Topic

REFRESH_INTERVAL = "5 seconds"

_STATE_SCHEMA = schemas.record(
    schemas.ARRIVAL_SCHEMA, schemas.FLEET_STATE, decommissioned=schemas.BOOLEAN
)


class FleetStateStore:
    """Stores the latest message, by arrival time, for each reporting robot.

    The table size is bounded by the active fleet. A decommissioned robot is kept as a hidden
    tombstone until it goes stale, so an older message in a later batch can't reinsert it.

    Args:
        store_dir: Directory of the state table.
        actions_dir: Directory containing the `operator_actions` table, reloaded on every batch.
    """

    def __init__(self, store_dir: str, actions_dir: str):
        self._table = VersionedTable(store_dir, _STATE_SCHEMA)
        self._actions_dir = actions_dir

    def start(
        self, spark: SparkSession, source: Topics, runner: StreamRunner
    ) -> StreamingQuery:
        states = decode(source.subscribe(spark, Topic.FLEET_STATE), Topic.FLEET_STATE)
        valid_states = states.filter(has_robot_id())
        return runner.start(
            "fleet-store", valid_states, self.upsert, interval=REFRESH_INTERVAL
        )

    def upsert(self, states: DataFrame, batch_label: str) -> None:
        spark = states.sparkSession
        actions = read_table(
            spark, self._actions_dir, "operator_actions", missing_ok=True
        )

        def merge_states(existing: DataFrame) -> DataFrame:
            combined = existing.drop("decommissioned").unionByName(states)
            return latest_per_robot(combined, actions, clock="received_ts")

        # Cache the batch, as it is scanned twice: for the max arrival time, then for recent rows.
        states.persist()
        try:
            self._table.update(spark, batch_label, merge_states)
        finally:
            states.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return exclude_decommissioned(self._table.read(spark))
