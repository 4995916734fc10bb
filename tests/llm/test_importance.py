"""Test importance resampling against pure-Python feature hashing and counting."""

import math
import re
import subprocess
import sys
from collections import Counter
from hashlib import sha256
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest

from curbrate.llm.importance import filter_sampled, resample
from curbrate.llm.queries import importance_sample
from curbrate.llm.tables import read_table
from curbrate.llm.word_features import (
    FeatureSpace,
    HeadVocabulary,
    build_head_vocabulary,
    with_features,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_importance_sample(
    docs, targets, space, percent=10, min_words=20, seed=0
) -> Counter:
    def hash_features(text: str | None) -> list[int]:
        words = split_words(text)
        bigrams = (
            map(b" ".join, zip(words, words[1:])) if space.longest_run == 2 else ()
        )
        return [crc32(feature) % space.buckets for feature in (*words, *bigrams)]

    source_counts = Counter(
        bucket for _, text in docs for bucket in hash_features(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_features(text)
    )
    source_total = source_counts.total() + space.buckets
    target_total = target_counts.total() + space.buckets

    def score_document(doc_id: int | None, text: str | None) -> tuple:
        ratios = [
            (target_counts[n] + 1)
            * source_total
            / ((source_counts[n] + 1) * target_total)
            for n in hash_features(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        hash_key = f"{seed}:{'' if doc_id is None else doc_id}"
        uniform = (int(sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        return doc_id, len(ratios), weight, weight + gumbel_noise

    eligible = [
        score_document(*doc) for doc in docs if len(split_words(doc[1])) >= min_words
    ]
    too_short = [
        score_document(*doc) for doc in docs if len(split_words(doc[1])) < min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    ranks = dict(enumerate(range(1, len(eligible) * percent // 100 + 1)))
    return Counter((*row, ranks.get(i)) for i, row in enumerate(eligible + too_short))


@pytest.mark.parametrize(
    "longest_run, head_size", [(1, 300), (2, 0), (2, 300), (2, 2**18)]
)
def test_matches_reference_for_any_head_vocabulary_size(spark, longest_run, head_size):
    rng = Random(1)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a_b[C]`d{9@Z",
        "x" * 100_000 + " y",
        "Re si " * 20_000,
        texts[0],
    ]
    docs = [
        *enumerate(texts, -3),
        (None, texts[1]),
        (None, texts[2]),
        *[(7, texts[10])] * 30,
    ]
    targets = [None, "", *texts[:5], "unseen words"]
    space = FeatureSpace(97, longest_run)
    options = {"percent": 35, "min_words": 2, "seed": 5, "space": space}
    target_df = make_documents_df(spark, enumerate(targets))
    result_df = resample(
        make_documents_df(spark, docs), target_df, head_size=head_size, **options
    )
    assert Counter(
        collect_sorted_rows(result_df, *COLUMNS)
    ) == reference_importance_sample(docs, targets, **options)


def test_head_vocabulary_caches_and_reuses_frequent_feature_hashes(spark):
    texts = [f"the cat {'z' * 65} rare{i}" for i in range(50)]
    vocab = build_head_vocabulary(
        make_documents_df(spark, enumerate(texts)), FeatureSpace(1000), size=5
    )
    assert sorted(vocab.words.to_pylist()) == [b"cat", b"the"]
    assert vocab.pair_buckets.tolist() == [crc32(b"the cat") % 1000]

    vocab.states[:], vocab.pair_buckets[:] = 1, 2
    _, buckets = vocab.features(pa.array(["The cat sat"]))
    assert buckets.to_pylist() == [
        [1, 1, crc32(b"sat") % 1000, 2, crc32(b" sat", 1) % 1000]
    ]


def test_broadcast_vocabulary_unpickles_without_curbrate(spark, monkeypatch, tmp_path):
    payloads = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", payloads.append)
    with_features(
        make_documents_df(spark, []), HeadVocabulary(FeatureSpace(), [b"the cat"])
    )
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(command, input=payloads[0], cwd=tmp_path, check=True)


def test_sample_favours_target_distribution_and_preserves_columns(spark):
    rng = Random(2)

    def make_text(topic: str) -> str:
        return " ".join(f"{topic}{rng.randrange(30)}" for _ in range(40))

    topics = ["law"] * 20 + ["sport"] * 180
    docs = make_documents_df(
        spark, [(i, make_text(topic), "en", topic) for i, topic in enumerate(topics)]
    )
    sampled_df = filter_sampled(
        docs, resample(docs, make_documents_df(spark, [(0, make_text("law"))] * 9))
    )
    assert sampled_df.columns == docs.columns
    assert (
        collect_sorted_rows(sampled_df, "source", "rank")
        == [("law", "in the way")] * 20
    )


def test_empty_tables(spark):
    docs = [(1, "one two"), (2, None)]
    empty_df = make_documents_df(spark, [])
    assert collect_sorted_rows(resample(empty_df, make_documents_df(spark, docs))) == []
    result_df = resample(
        make_documents_df(spark, docs), empty_df, percent=100, min_words=0
    )
    assert Counter(
        collect_sorted_rows(result_df, *COLUMNS)
    ) == reference_importance_sample(docs, [], FeatureSpace(), 100, 0)


def test_query_matches_reference(spark, sample_dir):
    docs = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    targets = [
        text
        for (text,) in collect_sorted_rows(
            read_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    result_df = importance_sample(spark, sample_dir)
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert Counter(collect_sorted_rows(result_df)) == reference_importance_sample(
        docs, targets, FeatureSpace(10_000, 1), seed=2024
    )
