"""Test that each pipeline stage is applied to the output of the previous stage."""

from random import Random

import pytest

import corpus_pipeline
from curbrate.workspace import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
)


def test_each_stage_removes_injected_defects_and_keeps_clean_documents(spark):
    rng = Random(0)
    texts = [generate_text(rng, 20_000 if n == 9 else 80 + 5 * n) for n in range(72)]
    rows = [
        (n, f"{text}\nRead more", "en", f"s{n % 6}", 0) for n, text in enumerate(texts)
    ]
    rows += [
        rows[1],
        (100, texts[2].replace(" ", "  "), "en", "s0"),
        (None, texts[3], None, None),
    ]
    rows += [
        (101, generate_text(rng, 99).upper(), "en", "s0"),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    stage_dfs = [make_documents_df(spark, rows)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused"), name))
    input_df, filtered_df, stripped_df, deduplicated_df, mixed_df, packed_df = stage_dfs

    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert filtered_df.count() == stripped_df.count() == 75
    clean_rows = [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)]
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_chars") == clean_rows
    )
    assert (
        collect_sorted_rows(
            mixed_df.filter("source = 's0'").groupBy("doc_id").count(), "count"
        )
        == [(2,)] * 12
    )
    token_count = sum(
        len(reference_token_ids(text)) + 1
        for (text,) in collect_sorted_rows(mixed_df, "text")
    )
    assert packed_df.groupBy().sum("length").first()[0] == token_count


@pytest.mark.parametrize(
    "name, row_counts",
    [
        ("quality_rules", [3]),
        ("line_dedup", [10]),
        ("simhash_near_dedup", [5]),
        ("source_mixing", range(7, 15)),
        ("best_fit_packing", [10]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, row_counts):
    text = generate_text(Random(0), 60)
    docs_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (8, text), (8, text), (None, text)]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    assert len(result_df.collect()) in row_counts
    assert result_df.dtypes == docs_df.dtypes or name == "best_fit_packing"


def test_text_duplicated_across_six_sources_is_kept_once(spark):
    text = f"{generate_text(Random(0), 60)}\n{generate_text(Random(1), 60)}"
    duplicate_rows = [(n, f"{text}\nRead more", "en", f"s{n}") for n in range(6)]
    unique_rows = [(10 + n, generate_text(Random(10 + n), 60)) for n in range(5)]
    docs_df = make_documents_df(
        spark,
        duplicate_rows
        + [(n, f"Read more\n{body}", "en", str(n)) for n, body in unique_rows],
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, "unused")
    deduplicated_df = corpus_pipeline.keep_one_of_each(spark, stripped_df, "unused")
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (0, text),
        *unique_rows,
    ]


def test_near_duplicates_with_null_ids_are_each_kept_once(spark):
    texts = [generate_text(Random(0), 60) + " " * num_spaces for num_spaces in range(3)]
    docs_df = make_documents_df(spark, [(None, text) for text in texts * 2])
    deduplicated_df = corpus_pipeline.keep_one_of_each(spark, docs_df, "unused")
    assert collect_sorted_rows(deduplicated_df, "text") == [(text,) for text in texts]


def test_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
