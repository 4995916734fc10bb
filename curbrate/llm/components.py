"""Group duplicates into connected components, where one component may hold a third of all nodes.

An edge is a row of two longs, `node` and `parent`. Tasks contract their local edges into stars,
then a pointer-jumping join moves each node to its grandparent. These are the two alternating steps
of Kiveris et al. (2014), so long chains converge in few iterations. Edges are partitioned by their
larger endpoint and stars are rooted at their smallest node, so no task has to process an entire
large star.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from curbrate.llm.batches import Batches, rebatch_by_group
from curbrate.llm.joins import salted_join
from curbrate.workspace import materialize

EDGES_SCHEMA = "node long, parent long"
_EDGES_PER_BATCH = 1_000_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def contract_edges_locally(links: DataFrame) -> DataFrame:
    """Contract each batch of `links` map-side, to limit the number of edges shuffled per node."""
    return links.mapInArrow(lambda batches: map(_contract, batches), EDGES_SCHEMA)


def label_components(links: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each linked `node` with the minimum `label` in its component as `component_id`.

    `links` comes from `build_star_edges` or `contract_edges_locally`. `labels_df` has one row of
    `node` and `label` per node.
    """
    stars_df = _find_roots(links)
    roots_df = stars_df.select(col("parent").alias("node"), "parent").distinct()
    members_df = materialize(
        stars_df.union(roots_df).join(labels_df, "node"), "component-members"
    )
    components_df = members_df.groupBy("parent").agg(
        F.min("label").alias("component_id"), count("*").alias("nodes")
    )
    labeled_df = salted_join(
        members_df, materialize(components_df, "components"), "parent", "nodes", "node"
    )
    return labeled_df.select("node", "component_id")


def _find_roots(links: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    while True:
        sorted_df = links.repartition("node").sortWithinPartitions("node")
        links = materialize(
            sorted_df.mapInArrow(_contract_by_node, EDGES_SCHEMA), "stars"
        )
        parents_df = links.select(
            col("parent").alias("node"), lit(None).alias("parent")
        )
        degrees_df = (
            links.union(parents_df)
            .groupBy("node")
            .agg(
                F.min("parent").alias("grandparent"),
                count("parent").alias("parents"),
                count_if(isnull("parent")).alias("children"),
            )
        )
        unconverged_df = materialize(
            degrees_df.filter("parents > 1 OR parents = 1 AND children > 0").select(
                col("node").alias("parent"), "grandparent", "children"
            ),
            "unsettled-nodes",
        )
        if unconverged_df.isEmpty():
            return links
        links = salted_join(
            links, unconverged_df, "parent", "children", "node", "left"
        ).select("node", coalesce("grandparent", "parent").alias("parent"))


def _contract_by_node(batches: Batches) -> Iterator[pa.RecordBatch]:
    return map(_contract, rebatch_by_group(batches, "node", _EDGES_PER_BATCH))


def _contract(links: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    return build_star_edges(links["node"].to_numpy(), links["parent"].to_numpy())
