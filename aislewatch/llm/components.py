"""Connected components of a graph with 64-bit node ids, without collecting edges to the driver."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from aislewatch.primitives.staging import as_lookup, materialize

EDGES_PER_TASK = 1_000_000

_LABELS_SCHEMA = "node long, component long"


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, the smallest reachable id. Root nodes are omitted.

    `links` is an edge list with two id columns. The partition key includes the larger endpoint, so
    a hub's edges are spread across all tasks. Each task reduces its partition to star graphs, then
    each star's nodes are relabelled with the parent of its root. This repeats until the stars are
    disjoint.
    """
    links = links.toDF("a", "b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("component")
    )
    n_edges = links.count()
    partition_hash = xxhash64("node", "component")
    while True:
        n_groups = max(math.ceil(n_edges / edges_per_task), 1)
        groups = links.withColumn("share", pmod(partition_hash, lit(n_groups))).groupBy(
            "share"
        )
        stars = materialize(groups.applyInArrow(_union_find, _LABELS_SCHEMA))
        if n_groups == 1:
            return stars
        parents = stars.groupBy(col("node").alias("centre")).agg(
            F.min("component").alias("up")
        )
        links = materialize(
            stars.join(as_lookup(parents), col("component") == col("centre"), "left")
            .groupBy("node", coalesce("up", "component").alias("component"))
            .agg(count("up").alias("n_moved"))
        )
        counts = links.agg(count("*"), count_distinct("node"), F.sum("n_moved"))
        n_edges, n_nodes, n_relabelled = counts.first()
        links = links.drop("n_moved")
        partition_hash = xxhash64("node")
        if n_edges == n_nodes and not n_relabelled:
            return links


def _union_find(links: pa.Table) -> pa.Table:
    """Run vectorized union-find: attach roots to smaller roots, then apply path compression."""
    ids, endpoints = np.unique([links["node"], links["component"]], return_inverse=True)
    roots = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(ids))
    return pa.table({"node": ids[is_non_root], "component": ids[roots[is_non_root]]})
