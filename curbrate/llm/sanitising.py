"""Redact personal data (PII) and the terms that reveal it, using only native Spark expressions.

The protected entities are the identifiers found in the corpus. Masking one isn't enough if a name
that always co-occurs with it remains. Following Sanchez and Batet (2016), an entity `e` has
information content `-log p(e)`, of which a term `t` reveals `log (p(e | t) / p(e))`. The revealed
fraction is the term's *disclosure* score: 0 if it says nothing about the entity, and 1 if it
uniquely identifies it.

Probabilities are estimated over the corpus's *distinct* texts, so duplicates do not affect the
score. A term and an entity co-occur in every text that contains both, however far apart.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from curbrate.llm.arrays import let, prefix_scan, sorted_contains, subarray
from curbrate.llm.identifiers import KINDS, find_identifiers, find_matches
from curbrate.llm.joins import salted_join, bitmap_prefilter, sparse_left_join
from curbrate.operators.skew import find_heavy_keys, spread_join
from curbrate.workspace import materialize, scaffolding

TERM = "term"
_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class DisclosureRule:
    """Thresholds for classifying a term as revealing.

    The term must co-occur with the same entity in at least `min_texts` distinct texts. If its
    disclosure score reaches `generalise_at`, it is replaced by a class placeholder such as
    `[NAME]`. If the score reaches `remove_at`, it is removed entirely.

    Masking applies to the texts that contain the entity. Any rare word can co-occur with an entity
    by chance, so the term is masked corpus-wide only if the pair co-occurs in at least
    `min_texts_to_spread` distinct texts.
    """

    min_texts: int = 1
    min_texts_to_spread: int = 3
    generalise_at: float = 0.8
    remove_at: float = 0.99


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Find and mask the personal data in `docs` (`doc_id`, `text`).

    Returns `doc_id`, the sanitised `text` and its `spans` for each row. Spans are sorted by `start`
    and also have `end` (code points, exclusive), `kind` and `replacement`. Identifiers become
    placeholders such as `[EMAIL]`. Revealing terms (kind `term`) are masked case-insensitively
    according to `rule`. Overlapping spans are merged and use the first span's replacement, except
    that a term never suppresses an identifier's replacement.

    Null text is treated as empty, and texts are never truncated. Duplicate rows are all returned but
    do not affect the scores. Ids may be null, extra columns are ignored, and empty input yields
    empty output.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    # Hash collisions are harmless here: colliding documents only share a list of terms to look for.
    texts = texts.withColumn("document", xxhash64("doc_id", "text"))
    texts = texts.withColumn("content", xxhash64("text"))
    with scaffolding(docs.sparkSession, "revealing-terms") as persist_result:
        revealing_terms = persist_result(_find_revealing_terms(texts, rule))
    spans = sort_array(concat(_identifier_spans(), _term_spans()))
    spans = let(spans, _drop_nested_term_spans).alias("spans")
    joined = sparse_left_join(texts, revealing_terms, "document", key_hash="document")
    return joined.select("doc_id", "text", spans).select(
        "doc_id",
        _mask_spans(col("text"), col("spans")).alias("text"),
        transform("spans", lambda span: span.dropFields("rank")).alias("spans"),
    )


def _term_hashes(text: Column) -> Column:
    """Return the hashes of the distinct terms in `text`."""
    terms = array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))
    return transform(terms, lambda term: xxhash64(term))


def _disclosure_score(pair_count: Column, num_texts: int) -> Column:
    information = -log(col("with_entity") / max(num_texts, 1))
    return try_divide(information + log(pair_count / col("with_term")), information)


def _find_texts_with_identifiers(texts: DataFrame) -> DataFrame:
    """Return `content`, `copies`, `entities` and `terms` per distinct text with an identifier."""
    identifiers = find_identifiers(col("text"))
    entities = transform(
        identifiers, lambda match: xxhash64(match.kind, lower(match.value))
    )
    pii_texts = _deduplicate_texts(texts.filter(size(identifiers) > 0)).withColumns(
        {"entities": array_distinct(entities), "terms": _term_hashes(col("text"))}
    )
    return materialize(pii_texts.drop("text"), "holders")


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    return texts.groupBy("content", "text").agg(count("*").alias("copies"))


def _find_entity_mentions(pii_texts: DataFrame) -> DataFrame:
    """Return (`entity`, `content`) rows with the entity's `with_entity` count and `largest` text.

    Entities that occur in exactly the same texts have identical counts, so they are merged.
    This avoids quadratic cost on long address lists.
    """
    num_pairs = (size("entities").cast("long") * size("terms")).alias("bulk")
    sized_texts = pii_texts.select("content", "copies", num_pairs, "entities")
    mentions = sized_texts.withColumn("entity", explode("entities")).drop("entities")
    entities = mentions.groupBy("entity").agg(
        count("*").alias("with_entity"),
        bit_xor("content").alias("its_texts"),
        F.max(struct("bulk", "content", "copies")).alias("largest"),
    )
    entities = materialize(entities, "entities")
    joined = salted_join(mentions, entities, "entity", "with_entity", "content")
    merged = joined.withColumn("entity", col("its_texts")).drop("its_texts", "bulk")
    return materialize(merged.distinct(), "mentions")


def _term_counts(
    texts: DataFrame, content_counts: DataFrame, candidate_terms: DataFrame
) -> DataFrame:
    """Count distinct texts per term (`with_term`), covering at least the `candidate_terms`.

    Counts all rows and then subtracts duplicates, which avoids shuffling non-duplicated texts.
    """
    duplicates = _deduplicate_texts(
        bitmap_prefilter(texts, content_counts.filter("copies > 1"), "content")
    )
    corrections = duplicates.filter("copies > 1").select(
        "text", (1 - col("copies")).alias("weight")
    )
    weighted = texts.select("text", lit(1).alias("weight")).unionByName(corrections)
    occurrences = weighted.select(
        "weight", explode(_term_hashes(col("text"))).alias("term")
    )
    grouped = bitmap_prefilter(occurrences, candidate_terms, "term").groupBy("term")
    return materialize(grouped.agg(F.sum("weight").alias("with_term")), "term-counts")


def _find_cooccurrences(
    texts: DataFrame, content_counts: DataFrame, num_texts: int, rule: DisclosureRule
) -> DataFrame:
    """Return a row for each `content` where an entity and a `term` co-occur; `pair` is their hash.

    Omits terms too common to reach the disclosure threshold even if they appeared in every text
    containing the entity, and the redundant pairs pruned by `_join_entities_and_terms`.
    """
    pii_texts = _find_texts_with_identifiers(texts)
    mentions = _find_entity_mentions(pii_texts)
    occurrences = pii_texts.select("content", explode("terms").alias("term"))
    may_reveal = (
        _disclosure_score(least("with_entity", "with_term"), num_texts)
        >= rule.generalise_at
    )
    # The most frequent entity bounds term frequency. An entity in every text carries no information.
    max_entity_count = (
        mentions.filter(col("with_entity") < num_texts)
        .agg(F.max("with_entity"))
        .first()[0]
    )
    counts = _term_counts(texts, content_counts, occurrences).withColumn(
        "with_entity", lit(max_entity_count or 1)
    )
    counts = counts.filter(may_reveal).drop("with_entity")
    occurrences = bitmap_prefilter(occurrences, counts, "term")
    occurrences = materialize(
        salted_join(occurrences, counts, "term", "with_term", "content"), "term-uses"
    )
    cooccurrences = _join_entities_and_terms(mentions, occurrences, may_reveal)
    return cooccurrences.withColumn("pair", xxhash64("entity", "term")).drop(
        "entity", "largest"
    )


def _join_entities_and_terms(
    mentions: DataFrame, occurrences: DataFrame, may_reveal: Column
) -> DataFrame:
    """Join entities and terms by text, avoiding a Cartesian product on address directories.

    An entity's largest text is searched only for terms that co-occur with the entity elsewhere. A
    term that co-occurs only there scores at least as high against the rarest entity with the same
    largest text, so that entity represents the others. Texts that still have many entities are salted.
    """
    in_largest = col("content") == col("largest.content")
    rarest = F.min(struct("with_entity", "entity")).alias("rarest")
    representatives = (
        mentions.filter(in_largest).groupBy("content", "copies", "largest").agg(rarest)
    )
    representatives = representatives.select("*", "rarest.*").drop("rarest")
    pruned_mentions = materialize(
        mentions.filter(~in_largest).unionByName(representatives), "listed-mentions"
    )
    heavy_keys = find_heavy_keys(pruned_mentions, "content", pairwise=True)
    cooccurrences = spread_join(
        occurrences, pruned_mentions, ["content"], heavy=heavy_keys, spread_by=["term"]
    )
    cooccurrences = materialize(cooccurrences.filter(may_reveal), "meetings")
    largest_text_matches = (
        cooccurrences.filter("with_entity > 1 AND with_term > 1")
        .groupBy("entity", "term", "with_entity", "largest")
        .agg(bool_or(in_largest).alias("is_met"))
        .filter("NOT is_met")
        .select(
            "entity",
            "term",
            "with_entity",
            "largest",
            "largest.content",
            "largest.copies",
        )
        .join(occurrences, ["content", "term"])
    )
    return cooccurrences.unionByName(materialize(largest_text_matches, "meetings"))


def _find_revealing_terms(texts: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return the sorted hashes of terms to `generalise` and `remove` per affected `document`."""
    keys = materialize(texts.select("document", "content"), "keys")
    content_counts = materialize(
        keys.groupBy("content").agg(count("*").alias("copies")), "contents"
    )
    num_texts = content_counts.count()
    cooccurrences = _find_cooccurrences(texts, content_counts, num_texts, rule)
    pairs = cooccurrences.groupBy("pair", "term", "with_entity", "with_term")
    pairs = materialize(pairs.agg(count("*").alias("with_both")), "pairs")

    disclosure = _disclosure_score(col("with_both"), num_texts)
    is_revealing = (col("with_both") >= rule.min_texts) & (
        disclosure >= rule.generalise_at
    )
    is_global = col("with_both") >= rule.min_texts_to_spread
    revealing_pairs = pairs.filter(is_revealing).withColumn(
        "goes", disclosure >= rule.remove_at
    )
    hits = _find_global_hits(texts, revealing_pairs.filter(is_global)).unionByName(
        _find_cooccurring_hits(keys, cooccurrences, revealing_pairs.filter(~is_global))
    )
    return hits.groupBy("document").agg(
        sort_array(collect_set(when(~col("goes"), col("term")))).alias("generalise"),
        sort_array(collect_set(when(col("goes"), col("term")))).alias("remove"),
    )


def _find_global_hits(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find every `document` containing a `term` from `pairs`; `goes` flags the term for removal."""
    terms = pairs.groupBy("term", "with_term").agg(F.max("goes").alias("goes"))
    terms = materialize(terms, "revealing-terms")
    occurrences = texts.select(
        "document", explode(_term_hashes(col("text"))).alias("term")
    )
    hits = salted_join(
        bitmap_prefilter(occurrences, terms, "term"),
        terms,
        "term",
        "with_term",
        "document",
    )
    return hits.select("document", "term", "goes")


def _find_cooccurring_hits(
    keys: DataFrame, cooccurrences: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Like `_find_global_hits`, but limited to documents that also contain the pair's entity."""
    matched = bitmap_prefilter(cooccurrences, pairs, "pair").join(
        pairs.select("pair", "goes"), "pair"
    )
    term_set = collect_set(struct("term", "goes")).alias("found")
    terms_by_text = materialize(
        matched.groupBy("content", "copies").agg(term_set), "terms-by-text"
    )
    hits = salted_join(keys, terms_by_text, "content", "copies", "document")
    return hits.select("document", inline("found"))


def _span(match: Column, kind: Column, replacement: Column) -> Column:
    return struct(
        match.start.alias("start"),
        array_position(lit([*KINDS, TERM]), kind).alias("rank"),
        match.end.alias("end"),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )


def _identifier_spans() -> Column:
    return transform(
        find_identifiers(col("text")),
        lambda match: _span(
            match, match.kind, format_string("[%s]", upper(match.kind))
        ),
    )


def _term_spans() -> Column:
    should_remove = partial(sorted_contains, col("remove"))
    should_generalise = partial(sorted_contains, col("generalise"))

    def is_revealing(value: Column) -> Column:
        return let(
            xxhash64(lower(value)),
            lambda term: should_remove(term) | should_generalise(term),
        )

    def build_term_span(match: Column) -> Column:
        placeholder = (
            when(match.value.rlike(r"^\p{N}+$"), "[NUMBER]")
            .when(match.value.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[TERM]")
        )
        replacement = when(should_remove(xxhash64(lower(match.value))), "").otherwise(
            placeholder
        )
        return _span(match, lit(TERM), replacement)

    spans = transform(
        find_matches(col("text"), _TERM_PATTERN, is_revealing), build_term_span
    )
    return when(isnotnull("remove"), spans).otherwise(array())


def _drop_nested_term_spans(spans: Column) -> Column:
    """Drop redundant term spans inside an identifier, whose parts also match as terms."""

    def filter_nested(max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (span.kind != TERM) | (span.end > zeroifnull(get(max_ends, i - 1)))

        return F.filter(spans, should_keep)

    return let(prefix_scan(spans.end, greatest), filter_nested)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace `spans` using a character array, since each `substring` would rescan from the start."""

    def rebuild_text(context: Column) -> Column:
        def slice_after_span(span_index: Column, end: Column) -> Column:
            start = zeroifnull(get(context.covered, span_index))
            return array_join(subarray(context.characters, start, end), "")

        def render_segment(span: Column, i: Column) -> Column:
            max_ends = when(span.kind == TERM, context.covered).otherwise(
                context.identified
            )
            should_emit = span.start >= zeroifnull(get(max_ends, i - 1))
            return when(
                should_emit,
                concat(slice_after_span(i - 1, span.start), span.replacement),
            )

        suffix = slice_after_span(size(spans) - 1, size(context.characters))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    identifier_ends = transform(spans, lambda span: when(span.kind != TERM, span.end))
    context = struct(
        split(text, "").alias("characters"),
        prefix_scan(spans.end, greatest).alias("covered"),
        prefix_scan(identifier_ends, greatest).alias("identified"),
    )
    return when(size(spans) == 0, text).otherwise(let(context, rebuild_text))
