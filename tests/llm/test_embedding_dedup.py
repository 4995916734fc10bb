"""Test lattice-hash embedding deduplication against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from curbrate.llm.embedding_dedup import split_skewed_buckets, cluster_embeddings
from curbrate.llm.lattice import NEIGHBOUR_OFFSETS, LatticeHash, nearest_e8
from curbrate.llm.queries import embedding_duplicates
from curbrate.llm.tables import read_embeddings
from curbrate.llm.vector_bundles import Bundler
from curbrate.operators.skew import HEAVY_KEY_ROWS_CONF
from curbrate.session import session_settings
from tests.builders import collect_sorted_rows
from tests.llm.corpus import min_component_ids, table, with_conflicting_columns
from tests.measuring import count_shuffled_rows


def make_embeddings_df(spark, rows, element_type: str = "double"):
    return with_conflicting_columns(
        table(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_duplicate_groups(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = min_component_ids(adjacency, ids)
    return sorted(
        zip(ids, adjacency.sum(axis=1) - 1, components, np.equal(ids, components))
    )


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert (
        len(NEIGHBOUR_OFFSETS) == 240
        and ((NEIGHBOUR_OFFSETS**2).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ NEIGHBOUR_OFFSETS.T).max() <= 1 + 1e-9


def test_unrelated_vectors_rarely_collide():
    unrelated = normalize_vectors(np.random.default_rng(1).normal(size=(3000, 64)))
    cells = LatticeHash().cells(unrelated, reach=0.2**0.5, table=0)
    assert len(np.unique(cells)) > 0.97 * len(unrelated)


@pytest.mark.parametrize("more_blocks", [1, 2])
def test_finer_hash_tables_preserve_recall(spark, more_blocks):
    rng = np.random.default_rng(4)
    hasher = LatticeHash.finer(more_blocks)
    originals = normalize_vectors(rng.normal(size=(300, 64)))
    vectors = np.r_[originals, rotate_vectors(originals, 0.9 + 1e-9, rng)]
    with session_settings(spark, {HEAVY_KEY_ROWS_CONF: "100000"}):
        clusters_df = cluster_embeddings(
            make_embeddings_df(spark, enumerate(vectors.tolist())), hashing=hasher
        )
    assert (
        hasher.blocks == 2 + more_blocks
        and np.mean(collect_sorted_rows(clusters_df, "n_links")) >= 0.97
    )


def test_shuffle_scales_linearly_for_anisotropic_embeddings(spark):
    def measure_shuffle_and_recall(size: int) -> tuple[int, float]:
        rng, results = np.random.default_rng(6), []
        unrelated = rotate_vectors(
            normalize_vectors(np.ones((size, 64))), 0.7**0.5, rng
        )
        vectors = np.r_[rotate_vectors(unrelated[:200], 0.901, rng), unrelated]
        df = make_embeddings_df(spark, enumerate(vectors.tolist()))
        n_shuffled = count_shuffled_rows(
            spark, lambda: results.extend(collect_sorted_rows(cluster_embeddings(df)))
        )
        return n_shuffled, np.mean([n_links > 0 for _, n_links, *_ in results[:200]])

    settings = {
        HEAVY_KEY_ROWS_CONF: "100000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    }
    with session_settings(spark, settings):
        (small_shuffle, _), (large_shuffle, recall) = measure_shuffle_and_recall(
            4000
        ), measure_shuffle_and_recall(8000)
    assert large_shuffle < 2.2 * small_shuffle and recall >= 0.97


@pytest.mark.parametrize("blocks", [1, 2, 3])
def test_probes_share_a_bucket_with_their_target_cell(blocks):
    rng = np.random.default_rng(5)
    hasher = LatticeHash(blocks=blocks)
    vectors = rotate_vectors(
        normalize_vectors(rng.normal(size=(1, 64))).repeat(400, 0), 0.97, rng
    )
    buckets, cells = hasher.visits(vectors, 0.2**0.5, table=3)
    assert (
        cells[:, :blocks] == hasher.cells(vectors, 0.2**0.5, table=3)[:, None]
    ).all()
    indexed = set(zip(buckets[:, :blocks].flat, cells[:, :blocks].flat))
    hits = np.isin(cells, cells[:, 0])
    assert (
        hits[:, blocks:].sum() > 100 and set(zip(buckets[hits], cells[hits])) == indexed
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(600, 64)))
    above_threshold = rotate_vectors(originals[:400], 0.9 + 1e-9, rng)
    rotated = np.r_[above_threshold, rotate_vectors(originals[400:], 0.9 - 1e-9, rng)]
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, enumerate(np.r_[originals, 5 * rotated].tolist()))
    )
    link_counts = [
        count for _, count in collect_sorted_rows(clusters_df, "vec_id", "n_links")
    ]
    assert np.mean(link_counts[:400]) >= 0.97 and not any(link_counts[400:600])
    assert link_counts[:600] == link_counts[600:]


@pytest.mark.parametrize("rows_per_task", ["100000", "10"])
def test_large_clusters_and_chains_match_brute_force(spark, rows_per_task):
    rng = np.random.default_rng(3)
    tight_seed, loose_seed, chain_start = np.split(
        normalize_vectors(rng.normal(size=(3, 32))), 3
    )
    chain = [chain_start]
    for _ in range(40):
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    clusters = [rotate_vectors(tight_seed.repeat(300, 0), 0.998, rng)]
    clusters += [rotate_vectors(loose_seed.repeat(80, 0), 0.95, rng)]
    vectors = np.concatenate(
        [*chain, *clusters, tight_seed.repeat(100, 0), rng.normal(size=(50, 32))]
    )
    vectors = vectors.astype(np.float32).astype(float)
    ids = rng.permutation(len(vectors)).tolist()

    df = make_embeddings_df(spark, zip(ids, vectors.tolist()), "float")
    with session_settings(spark, {HEAVY_KEY_ROWS_CONF: rows_per_task}):
        clusters_df = cluster_embeddings(
            df, hashing=LatticeHash(tables=32), bundle_size=40
        )
    assert collect_sorted_rows(clusters_df) == reference_duplicate_groups(ids, vectors)


def test_skewed_bucket_is_split_into_small_tiles_covering_all_pairs(spark):
    rows = [(bundle, 2, [{"vector": [3.0, 4.0]}]) for bundle in range(1000)]
    schema = "bundle long, width int, members array<struct<vector array<double>>>"
    bundler = Bundler(0.9, LatticeHash(tables=1, blocks=1))
    with session_settings(spark, {HEAVY_KEY_ROWS_CONF: "200"}):
        buckets_pdf = split_skewed_buckets(
            table(spark, schema, rows), bundler
        ).toPandas()
    covered_pairs = np.zeros((1000, 1000), bool)
    for _, tile in buckets_pdf.groupby("lane").bundle:
        assert len(tile) < 300
        covered_pairs[np.ix_(tile, tile)] = True
    assert covered_pairs.all()


def test_counts_duplicates_across_batches_and_partitions(spark):
    rows = [
        (vec_id, [3.0, 4.0] if vec_id % 3 else [4.0, 3.0]) for vec_id in range(5, 65)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        clusters_df = cluster_embeddings(
            make_embeddings_df(spark, rows).repartition(5), bundle_size=1
        )
    assert collect_sorted_rows(clusters_df) == [
        (vec_id, 59, 5, vec_id == 5) for vec_id, _ in rows
    ]


def test_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3e300, 4e300]),
        (None, [3e-310, 4e-310]),
    ]
    rows += [
        (3, [3.0, 4.0, 0.0]),
        (4, [-3.0, -4.0]),
        (None, [7.0]),
        *enumerate(invalid, 10),
    ]
    expected = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 3, 1, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in rows[4:]]
    assert Counter(
        collect_sorted_rows(cluster_embeddings(make_embeddings_df(spark, rows)))
    ) == Counter(expected)


def test_query_matches_reference(spark, sample_dir):
    ids, vectors = zip(
        *collect_sorted_rows(read_embeddings(spark, sample_dir), "vec_id", "embedding")
    )
    expected = reference_duplicate_groups(list(ids), np.array(vectors))
    assert collect_sorted_rows(embedding_duplicates(spark, sample_dir)) == expected


def test_empty_input_and_invalid_threshold(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        cluster_embeddings(make_embeddings_df(spark, []), threshold=1.5)
