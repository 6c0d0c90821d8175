"""Connected components of a graph of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.session import TASK_ROWS, limit
from curbflow.sources.scratch import materialize


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`: the smallest node id connected to each `node` through `edges` (`a`, `b`).

    Each task contracts one range partition of the edges. Nodes that appear in several partitions
    link their local roots, and those links form a much smaller graph for the next iteration. Giving
    nearby nodes similar ids keeps cross-partition links rare, so two or three iterations suffice
    regardless of path length.
    """
    spark = nodes.sparkSession
    edges = materialize(
        edges.selectExpr("bigint(greatest(a, b)) AS a", "bigint(least(a, b)) AS b")
    )
    labelled = nodes.withColumn("component", F.expr("bigint(node)"))
    min_partitions = spark.sparkContext.defaultParallelism
    while edge_count := edges.count():
        num_partitions = max(
            min_partitions, math.ceil(edge_count / limit(spark, TASK_ROWS))
        )
        partitioned = edges.repartitionByRange(num_partitions, "a")
        roots = materialize(
            partitioned.mapInArrow(_contract_edges, "component bigint, root bigint")
        )
        min_roots = roots.groupBy("component").agg(F.min("root").alias("_lowest"))
        labelled = (
            labelled.join(min_roots, "component", "left")
            .withColumn("component", F.expr("coalesce(_lowest, component)"))
            .drop("_lowest")
        )
        root_links = roots.join(min_roots, "component").filter("root != _lowest")
        edges = materialize(
            root_links.selectExpr("root AS a", "_lowest AS b")
            .distinct()
            .coalesce(num_partitions)
        )
        min_partitions = 1
    return labelled


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in one partition's edges to the smallest node id in its local component."""
    pairs = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not pairs:
        return
    nodes, endpoints = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"component": nodes, "root": nodes[parent]})
