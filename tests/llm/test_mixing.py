"""Test source mixing against hand-computed targets and pivotal rounding invariants."""

from random import Random

import numpy as np
import pytest

from curbrate.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from curbrate.llm.queries import source_mix
from curbrate.llm.tables import read_table
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents_df, table


def make_sized_documents_df(spark, rows):
    """Create documents from (id, word count, source) tuples."""
    return make_documents_df(
        spark, [(doc_id, "w " * size, None, source) for doc_id, size, source in rows]
    )


def weights(spark, *rows):
    return table(spark, "source string, weight double", rows)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_sized_documents_df(
        spark, [(1, 1, source) for source in ("😀", None, "Ｚ", "a", "B", "a")]
    )
    actual = dict(assign_cyclic_weights(docs, (3, 1, 2)).collect())
    assert actual == {"B": 3, "a": 1, "Ｚ": 2, "😀": 3, None: 1}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 50, None: 140}
    docs = make_sized_documents_df(
        spark, [(n, 1, source) for source, size in sizes.items() for n in range(size)]
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), volume=1.5)
    # Of the 450-word budget, a is capped at 20, then c at 100. The remaining 330 are split 1:3.
    totals = collect_sorted_rows(
        plan.groupBy("source", "source_size", "target").sum("taken")
    )
    assert [row[:3] for row in totals] == [
        (None, 140, 247.5),
        ("a", 10, 20),
        ("b", 100, 82.5),
        ("c", 50, 100),
    ]
    assert all(abs(taken - target) <= 0.5 for *_, target, taken in totals)


def test_deep_rounding_tree_meets_target_without_size_bias(spark):
    docs = make_sized_documents_df(
        spark, [(doc_id, (1, 5, 40)[doc_id % 3], "hot") for doc_id in range(4500)]
    )
    plan = plan_mix(docs, weights(spark, ("hot", 1)), volume=1.3, fan_in=17)
    plan_pdf = plan.toPandas()
    assert set(plan_pdf.copies) == {1, 2}
    assert abs(plan_pdf.taken.sum() - 1.3 * plan_pdf["size"].sum()) <= 20
    assert plan_pdf.groupby("size").copies.mean().tolist() == pytest.approx(
        [1.3] * 3, abs=0.04
    )

    repartitioned_plan = plan_mix(
        docs.repartition(5), weights(spark, ("hot", 1)), volume=1.3, fan_in=17
    )
    assert collect_sorted_rows(
        repartitioned_plan, "doc_id", "copies"
    ) == collect_sorted_rows(plan, "doc_id", "copies")


def test_edge_case_documents_and_weights(spark):
    long_text = " ".join(Random(0).choices("ab", k=300_000))
    rows = [(1, None), (2, " \n"), (3, "a b\vc"), (3, "a b\vc"), (None, long_text)]
    unweighted = [
        (7, "x", None, "zero"),
        (8, "x", None, "nan"),
        (9, "x", None, "unlisted"),
    ]
    docs = make_documents_df(spark, rows + unweighted)
    plan = plan_mix(
        docs, weights(spark, (None, 1), ("zero", 0), ("nan", float("nan"))), volume=5
    )
    assert collect_sorted_rows(plan, "doc_id", "size", "copies") == [
        (None, 300_000, 2),
        *[(1, 0, 0), (2, 0, 0), (3, 2, 2), (3, 2, 2), (7, 1, 0), (8, 1, 0), (9, 1, 0)],
    ]
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df, "doc_id") == [(None,)] * 2 + [(3,)] * 4


def test_duplicate_rows_are_rounded_within_their_group(spark):
    docs = make_sized_documents_df(spark, [(1, 10, "copies")] * 1000)
    plan = plan_mix(docs, weights(spark, ("copies", 1)), volume=1.5)
    assert collect_sorted_rows(plan.groupBy("copies").count()) == [(1, 500), (2, 500)]
    assert (
        collect_sorted_rows(apply_mix(docs, plan))
        == collect_sorted_rows(docs)[:1] * 1500
    )


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).count() == 0


def test_query_meets_targets_within_half_a_document(spark, sample_dir):
    actual = source_mix(spark, sample_dir).toPandas()
    source_stats = actual.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * actual["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (actual.taken <= 2 * actual["size"]).all() and actual.doc_id.is_unique

    docs = read_table(spark, sample_dir, "documents").toPandas()
    docs["size"] = [len((text or "").encode().split()) for text in docs.text]
    sizes = docs.groupby("source")["size"].sum()
    source_weights = np.resize([3, 1, 2], len(sizes))
    low = 0
    high = 2 * sizes.sum()
    for _ in range(80):
        scale = (low + high) / 2
        targets = np.minimum(2 * sizes, source_weights * scale)
        low, high = (scale, high) if targets.sum() < 1.5 * sizes.sum() else (low, scale)
    expected = docs.assign(
        source_size=docs.source.map(sizes), target=docs.source.map(targets)
    )
    columns = ["doc_id", "size", "source_size", "target"]
    np.testing.assert_allclose(
        *(pdf.sort_values("doc_id")[columns] for pdf in (actual, expected))
    )
