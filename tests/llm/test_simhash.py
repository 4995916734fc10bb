"""Test SimHash clustering against brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from curbrate.llm.golay import GolayDecoder
from curbrate.llm.queries import text_duplicates
from curbrate.llm.simhash import drop_near_duplicates, fingerprint, cluster_by_simhash
from curbrate.llm.tables import read_table
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    min_component_ids,
    generate_text,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def reference_components(
    ids: list, fingerprints: list[int], max_distance: int = 3
) -> list:
    values = np.array(fingerprints, np.uint64)
    return min_component_ids(
        np.bitwise_count(values[:, None] ^ values) <= max_distance, ids
    )


@given(st.text("aB É\t\n\x0b\x1c 😀"))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    "value", [0, -1, *np.random.default_rng(0).integers(-(2**63), 2**63, 4)]
)
def test_every_fingerprint_within_three_bits_shares_a_home_bucket(value):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    decoder = GolayDecoder()
    base_keys = decoder.keys(np.array([value])).to_pandas()
    neighbour_keys = decoder.keys(
        np.array(flip_masks, np.uint64).view(np.int64) ^ value
    ).to_pandas()
    assert 4 <= len(base_keys) <= 14
    assert neighbour_keys[
        neighbour_keys.bucket.isin(base_keys.bucket[~base_keys.is_probe])
    ].fingerprint.nunique() == len(flip_masks)


@pytest.mark.parametrize("max_distance, bucket_rows", [(3, 24), (1, 2048)])
def test_clusters_match_brute_force_reference(spark, max_distance, bucket_rows):
    rng = Random(1)
    base_words = generate_text(rng, 400).split()

    def make_near_duplicate() -> str:
        return " ".join(
            word if rng.random() > 0.008 else generate_text(rng, 1)
            for word in base_words
        )

    texts = [make_near_duplicate() for _ in range(250)] + [
        generate_text(rng, 30) for _ in range(40)
    ]
    texts += ["the same text"] * 150 + EDGE_CASE_TEXTS + [generate_text(rng, 70_000)]
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    rows += [rows[0], (None, texts[1]), (None, "no id and no partner")]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint((text or "").encode()) for _, text in rows]
    components = reference_components(
        ids, [value % 2**64 for value in fingerprints], max_distance
    )

    clusters_df = cluster_by_simhash(
        make_documents_df(spark, rows), 3, max_distance, bucket_rows
    )
    actual = collect_sorted_rows(clusters_df, "doc_id", "fingerprint", "component_id")
    assert Counter(actual) == Counter(zip(ids, fingerprints, components))
    assert len(set(components)) < len(set(fingerprints)) - 20


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, "a b c"),
        (3, "A  B c"),
        (3, "A  B c"),
        (4, None),
        (9, ""),
        (None, "other"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "other"),
        (3, "A  B c"),
        (4, None),
    ]


def test_handles_empty_input_and_rejects_excessive_max_distance(spark):
    assert cluster_by_simhash(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        cluster_by_simhash(make_documents_df(spark, []), max_distance=4)


def test_text_duplicates_query_matches_reference(spark, sample_dir):
    ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_components(ids, fingerprints),
    )
    assert collect_sorted_rows(text_duplicates(spark, sample_dir)) == list(expected)
