"""Connected components of a graph with string or numeric node IDs.

Each iteration contracts the edges within every partition to stars, then replaces each star's root
with that root's smallest neighbour. This is the star contraction of Kiveris et al. (2014) with a local
union-find as its combiner, so long chains take a logarithmic number of iterations. Edges are
partitioned by their larger endpoint, so the root of a giant component does not become a hot key.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from quotemill.operators.groups import salted_join
from quotemill.schemas import struct
from quotemill.workspace import materialize

_BATCHES_IN_MEMORY = 100


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return `(member, root)` per non-root node of the two-column `edges`. A component's root is its smallest node."""
    schema = struct(member=edges.schema[0].dataType, root=edges.schema[0].dataType)
    # Sort so that a retried task emits identical stars, since some of its output may already have been fetched.
    stars = (
        edges.toDF(*schema.names)
        .sortWithinPartitions(*schema.names)
        .mapInArrow(_contract_edges, schema)
    )
    while True:
        stars = materialize(
            stars.hint("rebalance", "member").mapInArrow(_contract_edges, schema),
            "components",
        )
        if _are_disjoint(stars):
            return stars.distinct()
        parents = stars.groupBy(col("member").alias("root")).agg(
            F.min(stars.root).alias("parent")
        )
        with_parents = salted_join(
            stars, materialize(parents, "component-parents"), "root", "left"
        )
        stars = with_parents.select("member", coalesce("parent", "root").alias("root"))


def _are_disjoint(stars: DataFrame) -> bool:
    """Return whether every node belongs to exactly one star, counting a root as a member of its own star."""
    nodes = stars.select(explode(array("member", "root")).alias("node"), "root")
    return (
        nodes.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("is_shared"))
        .filter("is_shared")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges so that every node links to the smallest node reachable within the chunk."""
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        edges = pa.Table.from_batches(chunk)
        nodes = (
            pa.chunked_array(edges["member"].chunks + edges["root"].chunks)
            .unique()
            .sort()
        )
        endpoints = [
            pc.index_in(edges[name], nodes).to_numpy() for name in ("member", "root")
        ]
        roots = find_min_reachable_nodes(len(nodes), *endpoints)
        members = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"member": nodes.take(members), "root": nodes.take(roots[members])}
        )


def find_min_reachable_nodes(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
