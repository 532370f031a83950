"""Cluster duplicates by finding connected components over distinct values, such as fingerprints or vectors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from quotemill.operators.components import (
    find_component_roots,
    find_min_reachable_nodes,
)
from quotemill.operators.groups import salted_join
from quotemill.workspace import materialize


class UnionFind:
    """Tracks connected components among the rows of one tile, using memory linear in the row count."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        src_roots = self.roots[src]
        dst_roots = self.roots[dst]
        if (needs_merge := src_roots != dst_roots).any():
            self.roots = find_min_reachable_nodes(
                len(self.roots), src_roots[needs_merge], dst_roots[needs_merge]
            )[self.roots]


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each node with its component's minimum `node` as `root` and minimum `least_id` as `component_id`."""
    roots_df = find_component_roots(edges_df).withColumnRenamed("member", "node")
    labelled_df = materialize(
        nodes_df.join(roots_df, "node", "left").withColumn(
            "root", coalesce("root", "node")
        ),
        "rooted",
    )
    component_ids_df = labelled_df.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return salted_join(
        labelled_df, materialize(component_ids_df, "component-ids"), "root"
    ).drop("least_id")
