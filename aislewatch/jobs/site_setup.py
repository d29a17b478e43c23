"""Parse the documents in a configuration directory into tables and a site map."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewatch import schemas
from aislewatch.operators.site import Site
from aislewatch.session import run_concurrently
from aislewatch.sources import config_files
from aislewatch.sources.config_files import ConfigKind
from aislewatch.sources.storage import Storage
from aislewatch.sources.tables import read_parquet, read_tables, table_path

# Output table names and their extraction functions, by document kind.
DOCUMENT_TABLES = {
    ConfigKind.GRAPH: {
        "nodes": config_files.graph_nodes,
        "edges": config_files.graph_edges,
    },
    ConfigKind.EXPERIMENT: {
        "fleets": config_files.experiment_fleets,
        "tasks": config_files.experiment_tasks,
        "faults": config_files.experiment_faults,
    },
}


def load_site(spark: SparkSession, config_dir: str) -> Site:
    """Load the site from `graph_nodes` and `graph_edges`, falling back to the latest map file."""
    if Storage(spark).exists(table_path(spark, config_dir, "graph_nodes")):
        return Site(*read_tables(spark, config_dir, "graph_nodes", "graph_edges"))
    files = config_files.read_config_files(spark, config_dir)
    latest_file = config_files.get_latest_file(files, ConfigKind.GRAPH)
    nodes = config_files.graph_nodes(latest_file).drop("file_id")
    if nodes.isEmpty():
        raise ValueError(
            f"{config_dir} holds neither graph tables nor a readable map file"
        )
    edges = config_files.graph_edges(latest_file).filter("usable")
    # Deduplicate on edge_id: robots reference lanes by id, so it must be unique.
    first_entries = edges.groupBy("edge_id").min("list_pos").toDF("edge_id", "list_pos")
    edges = edges.join(first_entries, ["edge_id", "list_pos"])
    return Site(nodes, edges.select(schemas.TABLE_SCHEMAS["graph_edges"].names))


def export_documents(
    files: DataFrame, kind: ConfigKind, output_dir: str
) -> dict[str, DataFrame]:
    """Write documents of one kind to new Parquet tables in `output_dir` and return the tables."""
    spark = files.sparkSession

    def export_table(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}")
        return read_parquet(spark, f"{output_dir}/{name}", df.schema)

    tables = DOCUMENT_TABLES[kind]
    exports = [
        partial(export_table, name, extract(files)) for name, extract in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, exports)))
