"""Test connected components on graph topologies that are hard to distribute."""

import numpy as np

from curbrate.llm.components import (
    EDGES_SCHEMA,
    label_components,
    contract_edges_locally,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import table


def test_long_chains_and_large_stars(spark):
    shuffled = (np.random.default_rng(0).permutation(300) + 1000).tolist()
    edges = [*zip(range(-50, 250), range(-49, 251)), *zip(shuffled, shuffled[1:])]
    edges += [(9000, leaf) for leaf in range(5000, 5400)] + [(7, 7), (7777, 7777)]
    nodes = sorted({node for edge in edges for node in edge})
    labels_df = table(spark, "node long, label long", [(node, -node) for node in nodes])
    components_df = label_components(
        contract_edges_locally(table(spark, EDGES_SCHEMA, edges)), labels_df
    )
    sizes = collect_sorted_rows(components_df.groupBy("component_id").count())
    assert sizes == [(-9000, 401), (-1299, 300), (-250, 301)]
