"""Remove boilerplate lines shared by many sites, such as menus, banners and licences."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from curbrate.llm.arrays import let
from curbrate.llm.joins import (
    document_key,
    salted_join,
    bitmap_prefilter,
    join_decisions,
)
from curbrate.workspace import materialize, scaffolding

_WHITE_SPACE = " \t\n\v\f\r"
# Trust an estimate only if it is this many standard errors away from the threshold.
_CONFIDENCE_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site: str | Column = "source",
    sketch_bits: int = 12,
    count_column: str | None = "n_removed_lines",
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove from `docs` (`doc_id`, `text`) every line that appears on at least `min_sites` sites.

    Returns all rows and columns. If present, `n_chars` is updated for shortened texts, and
    `count_column` is added or overwritten with the number of removed lines. Lines are split on LF,
    trimmed and compared by a 64-bit hash. Repetition within one site never makes a line boilerplate.
    With `copies_count_once`, exact duplicates of a whole text count toward only one of their sites,
    so that a widely copied text is preserved for downstream deduplication.

    Distinct sites per line are estimated with a HyperLogLog sketch of `2 ** sketch_bits` registers,
    merged before and after the shuffle. Only lines estimated near the threshold are counted exactly.

    Blank lines are always kept. A null text stays null, and one that loses every line becomes empty.
    Rows with a null site count as one site. Ids may be null. Duplicate rows are all returned and do
    not increase site counts. Long texts are never truncated, and empty input gives empty output.
    """
    if min_sites < 2:
        raise ValueError("boilerplate takes at least two sites")
    with scaffolding(docs.sparkSession, "boilerplate-places") as persist_result:
        lines = materialize(_line_hashes(docs, site), "line-hashes")
        line_sites = _with_one_site_per_text(lines) if copies_count_once else lines
        shared_lines = _find_shared_lines(line_sites, min_sites, sketch_bits)
        boilerplate_positions = persist_result(
            _find_occurrences(lines, shared_lines)
            .groupBy("doc_key")
            .agg(collect_set("place").alias("cut"))
        )

    def drop_boilerplate_lines(text_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(text_lines) - 1), col("cut")
        )
        return array_join(
            transform(retained_indices, lambda i: get(text_lines, i)), "\n"
        )

    def with_text(text: Column) -> Column:
        updated_row = col("row").withField("text", text)
        has_n_chars = "n_chars" in docs.columns
        return (
            updated_row.withField("n_chars", length(text))
            if has_n_chars
            else updated_row
        )

    cleaned_row = let(let(split("row.text", "\n"), drop_boilerplate_lines), with_text)
    cleaned_docs = join_decisions(
        docs, boilerplate_positions, document_key()
    ).withColumn("row", when(isnull("cut"), col("row")).otherwise(cleaned_row))
    if count_column:
        removed_count = zeroifnull(array_size("cut")).cast("long")
        cleaned_docs = cleaned_docs.withColumn(
            "row", col("row").withField(count_column, removed_count)
        )
    return cleaned_docs.select("row.*")


def _line_hashes(docs: DataFrame, site: str | Column) -> DataFrame:
    keyed_docs = docs.select(
        document_key().alias("doc_key"), xxhash64(site).alias("site"), "text"
    )
    exploded_lines = posexplode(split("text", "\n")).alias("place", "raw")
    lines = keyed_docs.select("doc_key", "site", exploded_lines)
    trimmed = btrim("raw", lit(_WHITE_SPACE))
    return lines.filter(trimmed != "").withColumn("line", xxhash64(trimmed)).drop("raw")


def _with_one_site_per_text(lines: DataFrame) -> DataFrame:
    lines = lines.withColumn("content", col("doc_key.content"))
    text_stats = lines.groupBy("content").agg(
        F.min("site").alias("least"),
        F.max("site").alias("greatest"),
        count("*").alias("lines"),
    )
    cross_site_duplicates = materialize(
        text_stats.filter("least < greatest"), "copied-texts"
    )
    joined = salted_join(
        lines, cross_site_duplicates, "content", "lines", "doc_key", "left"
    )
    return joined.select("doc_key", "line", coalesce("least", "site").alias("site"))


def _find_shared_lines(lines: DataFrame, min_sites: int, sketch_bits: int) -> DataFrame:
    """Return the `line` hashes found on at least `min_sites` sites, with their `occurrences`."""
    margin = max(1.0, min_sites * _CONFIDENCE_SIGMAS * 1.04 / math.sqrt(2**sketch_bits))
    line_stats = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("estimate"),
        count("*").alias("occurrences"),
    )
    candidates = materialize(
        line_stats.filter(col("estimate") >= min_sites - margin), "line-spreads"
    )
    is_confident = col("estimate") > min_sites + margin
    confirmed = (
        _find_occurrences(lines, candidates.filter(~is_confident))
        .groupBy("line", "occurrences")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    shared_lines = (
        candidates.filter(is_confident)
        .drop("estimate")
        .unionByName(confirmed.drop("sites"))
    )
    return materialize(shared_lines, "shared-lines")


def _find_occurrences(lines: DataFrame, target_lines: DataFrame) -> DataFrame:
    candidates = bitmap_prefilter(lines, target_lines, "line")
    return salted_join(candidates, target_lines, "line", "occurrences", "doc_key")
