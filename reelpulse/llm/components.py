"""Connected components of an edge list with integer node ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelpulse.llm.columns import hash_bucket
from reelpulse.operators.components import component_labels
from reelpulse.scratch import materialize


def connected_components(
    edges: DataFrame, edges_per_bucket: int = 1_000_000
) -> DataFrame:
    """Assign each `node` in `edges` (left, right) a `label` unique to its connected component.

    Hash buckets of about `edges_per_bucket` edges are reduced to star graphs within tasks. If there
    are multiple buckets, distributed contraction merges the stars that share nodes.
    """
    edges = materialize(edges)
    num_buckets = edges.count() // edges_per_bucket + 1
    bucketed = edges.withColumn(
        "slice", hash_bucket(num_buckets, "left", "right")
    ).groupBy("slice")
    stars = bucketed.applyInArrow(
        lambda bucket: spanning_stars(
            bucket["left"].to_numpy(), bucket["right"].to_numpy()
        ),
        "left long, right long",
    )
    return materialize(
        stars.toDF("node", "label") if num_buckets == 1 else component_labels(stars)
    )


def spanning_stars(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Link each node to the smallest node in its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"left": nodes, "right": nodes[parent]})
