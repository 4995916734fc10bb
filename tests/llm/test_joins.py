"""Test joining a small set of decisions to a large documents table."""

import pytest
from pyspark.sql.functions import lit

from curbrate.llm import joins
from curbrate.llm.joins import document_key, join_decisions
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.measuring import count_shuffled_rows


def decided(spark, rows: list[tuple], decision_rows: list[tuple]):
    keys_df = make_documents_df(spark, decision_rows).select(
        document_key().alias("doc_key")
    )
    return join_decisions(
        make_documents_df(spark, rows),
        keys_df.withColumn("cut", lit(1)),
        document_key(),
    )


@pytest.mark.parametrize("limits", [{}, {"_FILTER_WORDS": 1}, {"_TELLING_KEYS": 0}])
def test_returns_each_row_once_with_default_saturated_or_disabled_filter(
    spark, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(joins, name, limit)
    distinct_rows = [(doc_id, text) for doc_id in (None, 1) for text in EDGE_CASE_TEXTS]
    distinct_rows += [(doc_id, f"text {doc_id % 150}") for doc_id in range(2, 200)]
    rows = distinct_rows + distinct_rows[:20]
    decision_rows = distinct_rows[::4]
    joined_df = decided(spark, rows, decision_rows).select(
        "row.doc_id", "row.text", "row.cut", "cut"
    )
    expected = [
        (*row, "in the way", 1 if row in decision_rows else None) for row in rows
    ]
    assert sorted(map(tuple, joined_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_documents_or_decisions(spark):
    assert collect_sorted_rows(decided(spark, [], [(1, "a")]), "cut") == []
    assert collect_sorted_rows(decided(spark, [(1, "a")], []), "row.doc_id", "cut") == [
        (1, None)
    ]


def test_unmatched_documents_are_not_shuffled(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(5000)]
    assert (
        count_shuffled_rows(spark, lambda: decided(spark, rows, rows[:10]).collect())
        < 50
    )
