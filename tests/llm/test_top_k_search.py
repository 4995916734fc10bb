"""Test pruned top-k search against brute-force scoring of every query-document pair."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from curbrate.llm.queries import TOP_MATCHES_SQL, top_matches
from curbrate.llm.top_k_search import (
    build_index,
    leading_term,
    quantise_embeddings,
    search,
)
from curbrate.session import session_settings
from tests.builders import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_sql, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, weights array<long>"


def reference_top_k(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def rank_documents(query_id: int, query: list[int]) -> list[tuple]:
        scores = [
            (sum(map(math.prod, zip(query, weights))), vec_id)
            for vec_id, weights in docs
        ]
        top_k = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        return [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]

    return sorted(row for query in queries for row in rank_documents(*query))


def found(
    spark, docs: list[tuple], queries: list[tuple], block_size=4, **options
) -> list[tuple]:
    index_df = build_index(
        with_conflicting_columns(table(spark, VECTORS_SCHEMA, docs)), block_size
    )
    return collect_sorted_rows(
        search(
            index_df,
            with_conflicting_columns(table(spark, VECTORS_SCHEMA, queries)),
            **options,
        )
    )


@pytest.mark.parametrize(
    "spread, block_size, group_size",
    [(2, 1, 900), (200, 5, 2**22), (2**20, 32, 300), (2**29, 3, 900)],
)
def test_ranking_is_exact_for_any_block_and_group_size(
    spark, spread, block_size, group_size
):
    rng = np.random.default_rng(spread)
    weights = rng.integers(-spread, spread, (300, 6))
    weights[rng.choice(300, 100)] = weights[0]
    docs = list(zip(rng.permutation(np.arange(-20, 280)).tolist(), weights.tolist()))
    actual = found(spark, docs, docs[:60], block_size, k=7, group_size=group_size)
    assert actual == reference_top_k(docs, docs[:60], 7)


def test_prunes_blocks_whose_upper_bound_is_too_low_or_tied(spark):
    topics = [[9, 0, 0]] * 200 + [[0, 9, -1]] * 200 + [[-9, 0, 9]] * 200
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(topics)).coalesce(1)
    # Corrupt the later blocks so that scoring one would yield a document that outranks all others.
    corrupted_forward = when(col("ids")[0] >= 100, lit(bytes([99, 0, 0]))).otherwise(
        col("forward")
    )
    index_df = build_index(vectors_df, block_size=1).withColumn(
        "forward", corrupted_forward
    )
    result_df = search(index_df, table(spark, VECTORS_SCHEMA, [(0, [2, 1, -1])]), k=2)
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 18), (0, 2, 2, 18)]


@pytest.mark.parametrize("order", [leading_term, lambda: -col("vec_id")])
def test_index_order_does_not_affect_ranking_or_tie_breaking(spark, order):
    weights = np.random.default_rng(1).integers(-2, 3, (300, 3)).tolist()
    docs = list(enumerate([*weights, [], [0, 0, 0], [-7]]))
    vectors_df = table(spark, VECTORS_SCHEMA, docs).withColumn("place", lit("taken"))
    result_df = search(
        build_index(vectors_df, 5, order()), vectors_df.filter("vec_id >= 240"), k=7
    )
    assert collect_sorted_rows(result_df) == reference_top_k(docs, docs[240:], 7)


def test_leading_term_order_clusters_topics_so_off_topic_blocks_are_pruned(spark):
    rng = np.random.default_rng(2)
    weights = rng.integers(0, 3, (1600, 16))
    weights[np.arange(1600), np.arange(1600) % 16] = rng.integers(50, 90, 1600)
    docs = list(enumerate(weights.tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, docs).coalesce(1)
    is_on_topic = col("highs")[0] >= 50
    index_df = build_index(vectors_df, 4, leading_term())
    # Corrupt off-topic blocks so that scoring one would yield documents that outrank all others.
    corrupted_forward = when(is_on_topic, col("forward")).otherwise(
        lit(bytes([99] * 64))
    )
    # Blocks cannot span Arrow batches, and the default batch size in tests is very small.
    large_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3000"}
    with session_settings(
        spark, large_batch_conf | {"spark.sql.shuffle.partitions": "2"}
    ):
        assert build_index(vectors_df, 4).filter(is_on_topic).count() == 100
        assert index_df.filter(is_on_topic).count() == 25
        result_df = search(
            index_df.withColumn("forward", corrupted_forward),
            vectors_df.filter("vec_id = 0"),
            k=3,
        )
    assert collect_sorted_rows(result_df) == reference_top_k(docs, docs[:1], 3)


def test_rankings_accumulate_across_shards_with_multiple_query_batches(spark):
    weights = np.random.default_rng(0).integers(-9, 9, (14_000, 3))
    docs = list(enumerate(weights.tolist()))
    scores = weights[:1100] @ weights.T - 1000 * np.eye(1100, len(weights), dtype=int)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3000"}
    ):
        actual = found(spark, docs, docs[:1100], block_size=1, k=3)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert [vec_id for _, _, vec_id, _ in actual] == expected.ravel().tolist()


def test_handles_edge_case_vectors_null_ids_and_duplicates(spark):
    docs = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, []),
        (3, [-5]),
        (4, [1] * 50_000),
        (5, [0, 0, 0]),
    ]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [9, None])]
    actual = found(spark, docs + invalid_rows, docs + invalid_rows, k=9)
    assert actual == reference_top_k(docs, docs[1:], 9)
    assert found(spark, docs, [(8, [1]), (8, [-1])], k=2) == [
        (8, 1, 3, 5),
        (8, 2, 1, 1),
    ]
    assert found(spark, docs, []) == found(spark, [], docs) == []


def test_quantisation_rounds_down_and_scores_saturate_at_int64_limits(spark):
    vectors = [
        [-0.001, 0.999],
        [1e30, 0],
        [-1e30, 0],
        None,
        [None, 1],
        [math.nan],
        [-math.inf, 1],
    ]
    embeddings_df = table(
        spark, "vec_id int, embedding array<float>", enumerate(vectors)
    )
    quantised_df = quantise_embeddings(with_conflicting_columns(embeddings_df))
    assert collect_sorted_rows(quantised_df) == [
        (0, [-1, 255]),
        (1, [2**63 - 1, 0]),
        (2, [-(2**63), 0]),
    ]
    result_df = search(build_index(quantised_df), quantised_df.filter("vec_id = 1"))
    assert collect_sorted_rows(result_df) == [(1, 1, 0, 1 - 2**63), (1, 2, 2, -(2**63))]


def test_top_matches_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        top_matches(spark, sample_dir), run_sql(TOP_MATCHES_SQL, sample_dir)
    )
