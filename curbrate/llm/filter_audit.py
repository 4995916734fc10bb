"""Audit what each filter removes under every filter ordering, and compute its Shapley value.

Filters are modelled as players in a cooperative game, where a coalition's value is the number of
documents that fail any of its filters. Coalitions and document failures are both bitmasks with one
bit per filter. A step removes its filter's marginal contribution to the filters before it.

The game's potential (Hart and Mas-Colell, 1989) is 0 for the empty coalition. For any other, it is
defined so that the members' marginal contributions to the potential sum to the coalition's value.
A filter's Shapley value is its marginal contribution to the potential of the grand coalition.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    bit_count,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    inline,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from curbrate.llm.joins import salted_join
from curbrate.operators.projection import computed_once
from curbrate.workspace import materialize, scaffolding

# A predicate on a document's text and words that is true when the document fails.
Rule = Callable[[Column, Column], Column]

STANDARD_RULES: Mapping[str, Rule] = {
    "A": lambda text, words: size(words) < 200,
    "B": lambda text, words: size(array_distinct(words)) < size(words) / 2,
    "C": lambda text, words: regexp_count(text, lit("[A-Z]")) > length(text) / 50,
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
_WORD = r"[^\x20\x09-\x0D]+"
# Seven filters already produce 35,280 steps across all permutations.
_MAX_FILTERS = 7


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Rule] = STANDARD_RULES,
    copy_filter: str = "E",
    part: str = "source",
) -> DataFrame:
    """Audit `rules` and an exact-duplicate filter on `docs` (`doc_id`, `text`), grouped by `part`.

    A document fails `copy_filter` if one with a smaller id has the same text, regardless of that
    document's part or other failures. `labels` (`doc_id`, `quality`, `toxic`) marks documents as
    good or toxic. See `audit_orders` for the output columns.

    A null text or part is treated as an empty string, and texts are never truncated. A rule that
    evaluates to null passes. Null ids sort last and have no label. Repeated rows are all counted
    and are not flagged as duplicates of each other. A document with several labels is good, or
    toxic, if any label says so. Other columns are ignored, and empty input returns no rows.
    """
    filter_names = [*rules, copy_filter]
    if copy_filter in rules or len(filter_names) > _MAX_FILTERS:
        raise ValueError(
            f"need at most {_MAX_FILTERS} filters, each with a name of its own"
        )
    with scaffolding(docs.sparkSession, "failure-patterns") as persist_result:
        evaluated_df = materialize(
            _evaluate_rules(docs, list(rules.values()), part), "failures"
        )
        patterns = persist_result(
            _count_failure_patterns(
                _flag_duplicates(evaluated_df, 1 << len(rules)), labels
            )
        )
    return audit_orders(patterns, filter_names)


def audit_orders(patterns: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, with that step's `filter`.

    `patterns` holds the `docs`, `good` and `toxic` counts per `part` and `failed` bitmask. The
    result counts the documents `kept` after the step, `removed` by it, `redundant` (failing it but
    already removed), and failing only that filter (`unique_fails`). `good_lost` and `toxic_lost`
    count the removed documents with each label. `shapley` is the filter's Shapley value times the
    number of orderings, which equals its total removals across all orderings.
    """
    grand_coalition = 2 ** len(filter_names) - 1
    pattern_counts = collect_list(struct("failed", "docs", "good", "toxic")).alias(
        "patterns"
    )
    games_df = patterns.groupBy("part").agg(
        F.sum("docs").alias("total"), pattern_counts
    )
    for metric in ("docs", "good", "toxic"):
        games_df = computed_once(
            games_df, metric, _coalition_values(metric, grand_coalition)
        )
    games_df = computed_once(
        games_df, "potentials", _coalition_potentials(col("docs"), len(filter_names))
    )

    filter_bit = col("own")
    prior_mask = col("before")
    others_mask = grand_coalition - filter_bit

    def marginal_gain(values_col: str, coalition: Column) -> Column:
        return get(values_col, coalition + filter_bit) - get(values_col, coalition)

    return games_df.select("*", inline(_permutation_steps(filter_names))).select(
        "part",
        "filter_order",
        "step",
        (col("total") - get("docs", prior_mask + filter_bit)).alias("kept"),
        marginal_gain("docs", prior_mask).alias("removed"),
        (get("docs", filter_bit) - marginal_gain("docs", prior_mask)).alias(
            "redundant"
        ),
        marginal_gain("docs", others_mask).alias("unique_fails"),
        marginal_gain("good", prior_mask).alias("good_lost"),
        marginal_gain("toxic", prior_mask).alias("toxic_lost"),
        marginal_gain("potentials", others_mask).alias("shapley"),
        "filter",
    )


def _evaluate_rules(docs: DataFrame, rules: Sequence[Rule], part: str) -> DataFrame:
    """Compute each document's `failed` bitmask and text `digest` in the only scan of the texts."""
    text, words = col("text"), col("words")
    tokenized_df = docs.select(
        "doc_id",
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        coalesce(text, lit("")).alias("text"),
    ).withColumn("words", regexp_extract_all(text, lit(_WORD), 0))
    failure_bits = (
        when(rule(text, words), 1 << i).otherwise(0) for i, rule in enumerate(rules)
    )
    digest = substring(sha2(text, 256), 1, 32).alias("digest")
    return tokenized_df.select(
        "doc_id", "part", sum(failure_bits, lit(0)).alias("failed"), digest
    )


def _flag_duplicates(evaluated_df: DataFrame, duplicate_bit: int) -> DataFrame:
    digests_df = evaluated_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    )
    duplicates_df = materialize(
        digests_df.filter("rows > 1 AND first IS NOT NULL"), "copied-texts"
    )
    with_salt_key_df = evaluated_df.withColumn(
        "place", struct("doc_id", spark_partition_id())
    )
    is_duplicate = isnotnull("first") & ~col("doc_id").eqNullSafe(col("first"))
    return salted_join(
        with_salt_key_df, duplicates_df, "digest", "rows", "place", "left"
    ).withColumn(
        "failed", col("failed") + when(is_duplicate, duplicate_bit).otherwise(0)
    )


def _count_failure_patterns(evaluated_df: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels_df = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    label_counts = [F.sum(when(col(name), col("count"))) for name in ("good", "toxic")]
    return (
        evaluated_df.groupBy("doc_id", "part", "failed")
        .count()
        .join(doc_labels_df, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.sum("count"), *map(zeroifnull, label_counts))
        .toDF("part", "failed", "docs", "good", "toxic")
    )


def _coalition_values(metric: str, grand_coalition: int) -> Column:
    """For each coalition, sum `metric` over the `patterns` that fail any of its filters."""

    def coalition_value(coalition: Column) -> Column:
        failing_patterns = F.filter(
            "patterns", lambda pattern: pattern.failed.bitwiseAND(coalition) != 0
        )
        return aggregate(
            failing_patterns[metric], lit(0).cast("long"), lambda total, n: total + n
        )

    return transform(sequence(lit(0), lit(grand_coalition)), coalition_value)


def _coalition_potentials(values: Column, num_players: int) -> Column:
    """Compute each coalition's potential from the potentials of its subsets.

    Potentials are scaled by the number of orderings, so they are integers and division is exact.
    """

    def append_potential(potentials: Column, coalition: Column) -> Column:
        total = get(values, coalition) * math.factorial(num_players)
        for bit in (1 << i for i in range(num_players)):
            is_member = coalition.bitwiseAND(bit) != 0
            total += when(is_member, get(potentials, coalition - bit)).otherwise(0)
        return array_append(
            potentials, call_function("div", total, bit_count(coalition))
        )

    coalitions = sequence(lit(1), lit(2**num_players - 1))
    return aggregate(coalitions, array(lit(0)).cast("array<long>"), append_potential)


def _permutation_steps(filter_names: Sequence[str]) -> Column:
    """List each step of each ordering with its filter's bit (`own`) and prior mask (`before`)."""
    filter_bits = {name: 1 << i for i, name in enumerate(filter_names)}
    separator = "," if max(map(len, filter_names)) > 1 else ""
    steps = [
        {
            "filter_order": separator.join(order),
            "step": i + 1,
            "filter": name,
            "own": filter_bits[name],
            "before": sum(filter_bits[prior_name] for prior_name in order[:i]),
        }
        for order in permutations(filter_names)
        for i, name in enumerate(order)
    ]
    schema = "array<struct<filter_order string, step int, filter string, own int, before int>>"
    return from_json(lit(json.dumps(steps)), schema)
