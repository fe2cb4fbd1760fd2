"""Connected components of a graph that is too large for one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    explode,
    greatest,
    least,
)

from kerbwatch.session import staged


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return (node, component) for each node in ``edges`` (a, b).

    A component is identified by its minimum node id. Each task contracts a range partition of about
    ``edges_per_task`` edges, so the edges of a high-degree node are spread across tasks. A node
    labelled by several tasks links those labels, and this smaller graph is solved recursively.
    """
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    num_tasks = math.ceil(edges.count() / edges_per_task)
    partitioned = (
        ordered.repartitionByRange(num_tasks, "a", "b")
        if num_tasks > 1
        else ordered.coalesce(1)
    )
    local_labels = partitioned.mapInArrow(_contract, "node bigint, component bigint")
    if num_tasks <= 1:
        return staged(local_labels)
    labels = staged(
        local_labels.groupBy("node").agg(collect_set("component").alias("labels"))
    )
    label_edges = labels.select(
        array_min("labels").alias("a"), explode("labels").alias("b")
    )
    merged = connected_components(
        staged(label_edges.filter("a != b").distinct()), edges_per_task
    )
    nodes = labels.select("node", array_min("labels").alias("label"))
    joined = nodes.join(merged.withColumnRenamed("node", "label"), "label", "left")
    return staged(
        joined.select("node", coalesce("component", "label").alias("component"))
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the components within one partition by alternating hooking and pointer jumping."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
