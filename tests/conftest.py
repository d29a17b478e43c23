import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from aislewatch import schemas
from aislewatch.operators.site import Site
from aislewatch.session import create_local_df
from tests import builders
from tests.comparison import get_query_plan


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the stored test tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame that a job writes or checkpoints."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_query_plan(df))
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_plan(df))))
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
    return plans


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds a declared table from dicts. Omitted columns are null."""
    return lambda name, rows: create_local_df(spark, rows, schemas.TABLE_SCHEMAS[name])


@pytest.fixture(scope="session")
def corridor(table) -> Site:
    """Return a site with a single 100 m edge along the x axis, from node A to node B."""
    return Site(
        table("graph_nodes", builders.NODES), table("graph_edges", builders.EDGES)
    )
