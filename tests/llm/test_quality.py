"""Test text statistics against reference definitions and robust fits against injected outliers."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbrate.llm.quality import drop_rejected, evaluate_quality
from curbrate.llm.queries import quality_decisions
from curbrate.llm.robust_covariance import fit_robust_covariance
from curbrate.llm.text_statistics import compute_statistics
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@given(
    st.lists(
        st.sampled_from(["a ", "b ", "a\n", "\n", "\r", "#", "é", "😀", " ", "\x1c"])
    )
)
def test_statistics_match_reference(fragments):
    text = "".join(fragments)
    words = re.findall(WORD_PATTERN, text)
    lines = text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_positions = {
        i + n
        for i, gram in enumerate(trigrams)
        if trigrams.count(gram) > 1
        for n in range(3)
    }
    duplicate_lines = [
        line
        for i, line in enumerate(lines)
        if line in lines[:i] and re.search(WORD_PATTERN, line)
    ]
    stats = compute_statistics(text.encode())
    assert stats[:3] == (len(words), sum(map(len, words)), text.count("#"))
    assert (stats.n_dup_lines, stats.n_repeat_words) == (
        len(duplicate_lines),
        len(repeated_positions),
    )


def test_centre_and_covariance_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 360], [360, 400]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4000)
    # The outliers are mostly within each coordinate's range, but far from the principal axis.
    outliers = rng.multivariate_normal([80, -50], covariance, 2000)
    rows = [("hot", point) for point in np.r_[inliers, outliers].tolist()]
    rows += [("alone", [1.0, 2.0])] + [("copies", [3.0, 4.0])] * 50
    fits_df = fit_robust_covariance(
        table(spark, "group string, point array<double>", rows), width=2
    )
    singleton_fit, constant_fit, hot_key_fit = fits_df.orderBy("group").collect()

    whitening = np.array(hot_key_fit.whitening)
    assert hot_key_fit.centre == pytest.approx([50, -20], abs=1.5)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.15)
    assert (singleton_fit.centre, constant_fit.centre) == ([1, 2], [3, 4])
    assert singleton_fit.whitening == constant_fit.whitening == [[1, 0], [0, 1]]


@pytest.mark.parametrize("away", [400, 200, 120])
def test_small_group_outliers_match_exhaustive_min_covariance_determinant(spark, away):
    rng = np.random.default_rng(2)
    points = rng.uniform(-300, 300, (15, 1)) + rng.uniform(-20, 20, (15, 2))
    points[:4] = rng.uniform(-20, 20, (4, 2)) + [away, -away]
    subsets = (points[list(indices)] for indices in combinations(range(15), 9))
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    offsets = points - best_subset.mean(axis=0)
    expected_distances = (offsets @ np.linalg.inv(np.cov(best_subset.T)) * offsets).sum(
        axis=1
    ) ** 0.5

    rows = [("small", point) for point in points.tolist()]
    fit = fit_robust_covariance(
        table(spark, "group string, point array<double>", rows), width=2
    ).first()
    distances = np.linalg.norm(
        (points - fit.centre) @ np.transpose(fit.whitening), axis=1
    )
    assert (
        (distances > 6).tolist()
        == (expected_distances > 6).tolist()
        == [True] * 4 + [False] * 11
    )


def test_rejects_document_that_only_violates_feature_correlation(spark):
    rng = Random(2)

    def make_text(num_uppercase: int, num_ellipses: int) -> str:
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
        prefixes = [
            word[:3].upper() if i < num_uppercase else word[:3]
            for i, word in enumerate(words)
        ]
        suffixes = [
            "..." if i < num_ellipses else word[3:] for i, word in enumerate(words)
        ]
        return " ".join(map("".join, zip(prefixes, suffixes)))

    inliers = [(level, make_text(level**2, level**2)) for level in range(20)] * 2
    decisions_df = evaluate_quality(
        make_documents_df(spark, [*inliers, (99, make_text(18**2, 1))])
    )
    assert collect_sorted_rows(decisions_df.filter("NOT kept"), "doc_id") == [(99,)]


def test_quality_is_evaluated_per_language_and_source(spark):
    rng = Random(1)
    inliers = [(n, generate_text(rng, 60 + 9 * n), "en", None) for n in range(60)]
    inliers += [
        (n, generate_text(rng, 200).upper(), None, "en") for n in range(100, 120)
    ]
    inliers += [inliers[0]] * 80 + [(None, generate_text(rng, 80_000), "en", None)]
    inliers += [(200, generate_text(rng, 50).replace(" ", "### "), "fr", "alone")]
    outliers = [
        (300, generate_text(rng, 200).upper(), "en", None),
        (301, generate_text(rng, 200).replace(" ", "### "), "en", None),
        (302, generate_text(rng, 200), None, "en"),
    ]
    base_failures = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 49),
                f"{generate_text(rng, 40)} " * 2,
            ],
            400,
        )
    ]
    docs_df = make_documents_df(spark, inliers + outliers + base_failures)
    decisions_df = evaluate_quality(docs_df)

    assert collect_sorted_rows(
        decisions_df.filter("NOT kept"), "doc_id", "base_failed"
    ) == [(row[0], row in base_failures) for row in outliers + base_failures]
    accepted_df = drop_rejected(docs_df, decisions_df)
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(
        make_documents_df(spark, inliers)
    )


def test_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0


def test_quality_decisions_keeps_documents_labelled_good(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    decisions_df = quality_decisions(spark, sample_dir).join(labels_df, "doc_id")
    assert collect_sorted_rows(
        decisions_df.filter("quality = 1 AND NOT base_failed").select("kept").distinct()
    ) == [(True,)]
