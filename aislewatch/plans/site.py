"""Queries for the site graph, robot positions and mission routes."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.jobs.site_setup import export_documents, load_site
from aislewatch.operators import missions, site
from aislewatch.primitives.staging import scratch_folder
from aislewatch.sources.config_files import ConfigKind, planned_robots
from aislewatch.sources.tables import read_table


def graph_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path distance between every pair of connected nodes."""
    return load_site(spark, data_dir).distances()


def routable_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency list for in-service robots, excluding repair and reserve bays."""
    return load_site(spark, data_dir).routable_adjacency()


def nearest_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest node to each reported position."""
    return site.nearest_nodes(
        read_table(spark, data_dir, "telemetry"), load_site(spark, data_dir)
    )


def nearest_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest lane to each reported position and compare it with the reported lane."""
    return site.nearest_edges(
        read_table(spark, data_dir, "telemetry"), load_site(spark, data_dir)
    )


def dist_to_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining distance to the robot's goal along the lanes for every message."""
    telemetry = read_table(spark, data_dir, "telemetry")
    return (
        load_site(spark, data_dir)
        .with_dist_to_goal(telemetry)
        .select("msg_id", "dist_to_goal")
    )


def mission_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each robot's mission into legs, each with its distance and timeout."""
    experiments = read_table(spark, data_dir, "experiments")
    return missions.mission_legs(experiments, load_site(spark, data_dir))


def mission_route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mission's total route length and its unreachable goals."""
    experiments = read_table(spark, data_dir, "experiments")
    return missions.mission_route_lengths(experiments, load_site(spark, data_dir))


def load_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edges of the saved warehouse maps and flag the invalid ones."""
    return _export_configs(spark, data_dir, ConfigKind.GRAPH)["edges"]


def load_experiment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the robots of the saved experiment configs, with their first task and planned faults."""
    return planned_robots(**_export_configs(spark, data_dir, ConfigKind.EXPERIMENT))


def _export_configs(
    spark: SparkSession, data_dir: str, kind: ConfigKind
) -> dict[str, DataFrame]:
    files = read_table(spark, data_dir, "config_files")
    return export_documents(files, kind, scratch_folder(spark, kind))
