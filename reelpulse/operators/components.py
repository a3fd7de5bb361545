"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.lookup import lookup_join
from reelpulse.scratch import ScratchTable, materialize, write_scratch_table


def component_labels(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated `node` a `label` that identifies its connected component.

    `edges` has the columns `left` and `right`, of any orderable type; a label is one of the
    component's nodes. Each iteration maps every node to the node with the minimum hash among itself
    and its neighbours. This shrinks the graph by a constant factor regardless of topology, so even
    a long chain needs only O(log n) iterations, each on less data than the last.
    """
    mappings: list[ScratchTable] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leaders = write_scratch_table(_elect_leaders(edges, seed=len(mappings)))
        mappings.append(leaders)
        edges = _normalize_edges(
            relabel(relabel(edges, "left", leaders), "right", leaders)
        )
    if not mappings:
        return edges.toDF("node", "label")
    labels = mappings.pop().rows
    for leaders in reversed(mappings):
        previous_mapping = leaders.rows.toDF("member", "leader")
        labels = relabel(previous_mapping, "leader", labels).toDF("node", "label")
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame | ScratchTable) -> DataFrame:
    """Replace the node in `column` with its label, if it has one."""
    labelled = lookup_join(
        df.withColumn("node", F.col(column)), labels, ["node"], "left"
    )
    return labelled.withColumn(column, F.coalesce("label", "node")).select(df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = (
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize(
        edges.where(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("left", "right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*hashed_endpoints).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("label"))
