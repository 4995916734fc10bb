"""Test boilerplate removal against exact counts of distinct sites per line."""

from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import lit

from curbrate.llm.boilerplate import remove_boilerplate
from curbrate.llm.queries import texts_without_boilerplate
from curbrate.llm.tables import read_table
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def reference_remove_boilerplate(rows: list[tuple], min_sites: int) -> Counter:
    line_sites = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").encode().split(b"\n"):
            line_sites[line.strip()].add(site)
    line_sites[b""].clear()
    cleaned = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if len(line_sites[line.encode().strip()]) < min_sites
        ]
        cleaned[
            doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines)
        ] += 1
    return cleaned


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [(1, "Menu\nown\n\n Menu\r\n", None, "a"), (2, "Menu", None, None)]
    rows += [(None, "menu\nMenu\nFooter", None, "b")] * 50 + [
        (3, "Footer\n", None, "a")
    ]
    rows += [(4, text, None, site) for text in EDGE_CASE_TEXTS[:3] for site in "abc"]
    rows += [(5, generate_text(Random(0), 50_000).replace(" ", "\nMenu\n"), None, "a")]
    docs = make_documents_df(spark, rows).withColumn(
        "n_removed_lines", lit("in the way")
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    actual = Counter(
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_removed_lines")
    )
    assert (
        cleaned_df.columns == docs.columns
        and actual == reference_remove_boilerplate(rows, 3)
    )
    assert actual[1, "own\n\n", 2] == actual[2, "", 1] == actual[3, "Footer\n", 0] == 1


def test_low_precision_sketches_give_exact_results_at_threshold(spark):
    def make_site_text(site: int) -> str:
        site_counts = [9, *range(280, 320), 900]
        return "\n".join(f"on {n} sites" for n in site_counts if (site - n) % 900 < n)

    rows = [(site, make_site_text(site), None, f"site {site}") for site in range(900)]
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=300, sketch_bits=7
    )
    actual = Counter(
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_removed_lines")
    )
    assert actual == reference_remove_boilerplate(rows, 300)


def test_empty_input(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents").drop("n_chars")
    )
    actual = collect_sorted_rows(texts_without_boilerplate(spark, sample_dir))
    assert Counter(actual) == reference_remove_boilerplate(rows, 5)
