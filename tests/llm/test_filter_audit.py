"""Test the filter audit against a per-document simulation of every filter order."""

import re
from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import get

from curbrate.llm.filter_audit import audit_filters
from curbrate.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions
from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_sql,
    table,
    with_conflicting_columns,
)


def get_failed_filters(
    doc_id: int | None, text: str | None, docs: list[tuple]
) -> set[str]:
    text = text or ""
    words = text.encode().split()
    duplicate_ids = [
        other_id
        for other_id, other_text, *_ in docs
        if (other_text or "") == text and other_id is not None
    ]
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(doc_id is None or other_id < doc_id for other_id in duplicate_ids),
    }
    return {name for name, failed in failure_flags.items() if failed}


def reference_filter_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [
        (source or "", doc_id, get_failed_filters(doc_id, text, docs))
        for doc_id, text, _, source in docs
    ]
    rows, shapley_totals = [], Counter()
    for part in {part for part, *_ in evaluated}:
        part_docs = [
            (doc_id, failed)
            for doc_part, doc_id, failed in evaluated
            if doc_part == part
        ]
        for order in permutations("ABCDE"):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                n_redundant = sum(name in failed for _, failed in part_docs) - len(
                    removed
                )
                n_exclusive = sum(failed == {name} for _, failed in part_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_exclusive,
                    *removed_by_label,
                )
                rows.append(((part, "".join(order), step, *counts), name))
                shapley_totals[part, name] += len(removed)
    return sorted((*row, shapley_totals[row[0], name], name) for row, name in rows)


def test_counts_match_reference_for_every_filter_order(spark):
    rng = Random(1)

    def make_text() -> str:
        n_words = rng.choice([199, 200, 200, 400])
        vocab_size = rng.choice([99, 100, 400])
        text = " ".join(f"w{i % vocab_size}" for i in range(n_words))
        return rng.choice([text, text, text.upper()]) + rng.choice(["", "", "|"])

    texts = [make_text() for _ in range(120)] + [
        *EDGE_CASE_TEXTS,
        "A" + "é" * 49,
        "A" + "😀" * 48,
    ]
    texts += ["a hot text"] * 80 + ["word " * 100_000]
    ids = rng.sample(range(-50, 500), len(texts))
    docs = [
        (*doc, "en", rng.choice(["web", "Web", "", None])) for doc in zip(ids, texts)
    ]
    docs += [
        *docs[:9],
        (None, texts[0], "en", "web"),
        *[(None, "only here", "en", "lone")] * 2,
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, 2]))
        for doc_id in ids[::2] * 2
    ]
    labels += [(None, 1, 1), (9999, 1, 1)]
    audit_df = audit_filters(
        make_documents_df(spark, docs),
        with_conflicting_columns(table(spark, "labels", labels)),
    )
    assert collect_sorted_rows(audit_df) == reference_filter_audit(docs, labels)


def test_custom_rules_and_grouping_column(spark):
    docs = make_documents_df(
        spark, [(1, "a b", "en"), (2, "a b", "en"), (3, "b", "en"), (4, "", "en")]
    )
    rules = {"starts": lambda text, words: get(words, 0) == "a"}
    audit_df = audit_filters(
        docs, table(spark, "labels", []), rules, copy_filter="copy", part="lang"
    )
    assert collect_sorted_rows(
        audit_df, "part", "filter_order", "filter", "kept", "removed", "shapley"
    ) == [
        ("en", "copy,starts", "copy", 3, 1, 1),
        ("en", "copy,starts", "starts", 2, 1, 3),
        ("en", "starts,copy", "copy", 2, 0, 1),
        ("en", "starts,copy", "starts", 2, 2, 3),
    ]
    with pytest.raises(ValueError, match="name of its own"):
        audit_filters(docs, table(spark, "labels", []), rules, copy_filter="starts")


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            audit_filters(
                make_documents_df(spark, []), table(spark, "labels", [(1, 1, 1)])
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(FILTER_INTERACTIONS_SQL, sample_dir)
    assert_same_rows(filter_interactions(spark, sample_dir), expected)
