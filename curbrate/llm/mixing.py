"""Mix sources to target weights by pivotal dependent rounding, using only Spark expressions.

Upsampling a source by 1.4 gives each document one guaranteed copy and a second with probability
0.4. Independent sampling would miss the target by a random amount, so the probabilities are rounded
jointly (Deville and Tillé, 1998). Each step pools the fractional word counts of two documents and
randomly reallocates them until one is fully rounded up or down. The other carries over to the next
step. Every step preserves both the total and each document's expected value.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from curbrate.llm.arrays import let
from curbrate.llm.joins import document_key, group_key, salted_join, join_decisions
from curbrate.operators.ordering import with_row_index
from curbrate.session import get_shuffle_partitions
from curbrate.workspace import materialize, scaffolding

_WORD = r"[^\x20\x09-\x0D]+"
_COPIES_PER_BATCH = 256


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources_df = materialize(docs.select("source").distinct(), "sources")
    weights = lit([float(weight) for weight in cycle])
    return with_row_index(sources_df, [asc_nulls_last("source")]).select(
        "source",
        get(weights, (col("row_index") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many copies of each row of `docs` (`doc_id`, `text`, `source`) go into the mix.

    Sizes are word counts. A budget of `volume` times the corpus size is split across sources by
    `weights` (`source`, `weight`). Each source is capped at `max_copies` times its size, with the
    excess redistributed to the others. Returns `doc_id`, `source`, `size`, `source_size`, `target`,
    `copies`, `taken` (size times copies) and `doc_key` for every row.

    Rounding runs as a tree reduction over groups of about `fan_in`, each passing its unresolved
    document to the next level. A source's last one is rounded to nearest, so the source is within
    half a document of its target. The result depends on the data and `seed`, but not on row order
    or partitioning.

    Null text has size 0, and documents without words get no copies. Null is a valid source, and
    sources without a positive, finite weight contribute nothing. Duplicate rows are all counted,
    and their copy counts differ by at most one. Ids may be null, other columns are ignored, and
    empty input returns no rows.
    """
    if volume < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("need volume >= 0, max_copies >= 1 and fan_in >= 2")
    word_count = zeroifnull(regexp_count("text", lit(_WORD))).cast("long")
    sized_df = docs.select(
        document_key("source").alias("doc_key"), "source", word_count.alias("size")
    )
    with scaffolding(docs.sparkSession, "mix") as persist_result:
        units_df = sized_df.groupBy(*sized_df.columns).agg(F.count("*").alias("rows"))
        units_df = materialize(
            units_df.withColumn("group", group_key("source")), "document-sizes"
        )
        targets_df = _compute_source_targets(units_df, weights, volume, max_copies)
        sampling_rate = zeroifnull(
            when(col("size") > 0, col("target") / col("source_size"))
        )
        # Duplicate rows pool their expected copies, leaving at most one copy to round randomly.
        expected_copies = sampling_rate * col("rows")
        unit_size = col("size")
        seeded_hash = xxhash64(lit(seed), "doc_key")
        candidates_df = salted_join(
            units_df, targets_df, "group", "units", "doc_key"
        ).select(
            struct("source", "source_size", "target").alias("origin"),
            pmod(seeded_hash, ceil(col("units") / fan_in)).alias("slot"),
            struct(
                unit_size.cast("double").alias("stake"),
                seeded_hash.alias("draw"),
                floor(expected_copies).alias("sure"),
                *("doc_key", "size", "rows"),
            ).alias("unit"),
            ((expected_copies - floor(expected_copies)) * unit_size).alias("mass"),
        )
        max_units = targets_df.agg(F.max("units")).first()[0] or 0
        total_copies = col("unit.sure") + (2 * col("mass") > col("unit.stake")).cast(
            "long"
        )
        copies = call_function(
            "div", total_copies + col("repeat") - 1, col("unit.rows")
        )
        plan = (
            _tree_pivotal_round(candidates_df, max_units, fan_in)
            .withColumn("repeat", explode(sequence(lit(1), "unit.rows")))
            .select(
                *("unit.doc_key.doc_id", "origin.source", "unit.size"),
                *("origin.source_size", "origin.target"),
                copies.alias("copies"),
                (copies * col("unit.size")).alias("taken"),
                "unit.doc_key",
            )
        )
        return persist_result(plan)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` according to the output of `plan_mix`, keeping all columns.

    If only some rows with the same id, text and source get an extra copy, all the extra copies are
    made from one representative row.
    """
    min_copies = F.min("copies")
    copy_counts_df = plan.groupBy("doc_key").agg(
        min_copies.alias("copies"),
        (F.sum("copies") - min_copies * F.count("*")).alias("further"),
    )
    overrides_df = materialize(
        copy_counts_df.filter("copies != 1 OR further > 0"), "copies"
    )
    joined_df = join_decisions(docs, overrides_df, document_key("source"))
    mixed_df = _replicate_rows(joined_df, coalesce("copies", lit(1)))
    if overrides_df.filter("further > 0").isEmpty():
        return mixed_df
    batch_starts = sequence(lit(0), col("further") - 1, lit(_COPIES_PER_BATCH))
    representatives_df = (
        joined_df.filter("further > 0")
        .groupBy("doc_key", "further")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
        .withColumn("start", explode(batch_starts))
        .repartition(get_shuffle_partitions(docs.sparkSession), "doc_key", "start")
    )
    batch_copies = least(col("further") - col("start"), lit(_COPIES_PER_BATCH))
    return mixed_df.union(_replicate_rows(representatives_df, batch_copies))


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    repeats = array_repeat(lit(0), num_copies.cast("int"))
    return df.select("row", explode(repeats)).select("row.*")


def _compute_source_targets(
    units_df: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` word count by water-filling.

    Raises the words per unit of weight until the uncapped sources cover the remaining budget.
    """
    weight = col("weight").cast("double")
    valid_weights_df = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights_df = valid_weights_df.groupBy(
        group_key("source").alias("group")
    ).agg(F.max(weight).alias("weight"))
    sizes_df = units_df.groupBy("group").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        F.count("*").alias("units"),
    )
    sources_df = materialize(
        sizes_df.join(source_weights_df, "group", "left").fillna({"weight": 0}),
        "source-sizes",
    )
    cap = col("source_size") * max_copies
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (volume * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _tree_pivotal_round(
    candidates_df: DataFrame, max_units: int, fan_in: int
) -> DataFrame:
    """Round each unit's `mass` to 0 or its full size (`stake`), except for one unit per source.

    Each group is processed largest first, so the unit left unresolved tends to be small.
    """
    resolved_dfs = []
    for level in count(1):
        groups_df = candidates_df.groupBy("origin", "slot").agg(
            sort_array(collect_list(struct("unit", "mass")), asc=False).alias("field")
        )
        rounded_df = groups_df.withColumn(
            "end", _pivotal_round(col("field"), level)
        ).select(
            "origin", "slot", "end", posexplode("field.unit").alias("place", "unit")
        )
        is_unresolved = col("place") == col("end.holder")
        is_rounded_up = array_contains("end.winners", col("place"))
        mass = (
            when(is_unresolved, col("end.mass"))
            .when(is_rounded_up, col("unit.stake"))
            .otherwise(0.0)
        )
        result_df = rounded_df.select(
            "origin",
            expr(f"slot DIV {fan_in}").alias("slot"),
            "unit",
            mass.alias("mass"),
            is_unresolved.alias("is_open"),
        )
        if max_units <= fan_in**level:
            return reduce(DataFrame.unionByName, resolved_dfs, result_df)
        result_df = materialize(result_df, "duels")
        resolved_dfs.append(result_df.filter("NOT is_open"))
        candidates_df = result_df.filter("is_open")


def _pivotal_round(candidates: Column, level: int) -> Column:
    """Round a group by pairing the unresolved unit (the pivot) with each subsequent unit.

    Returns the final pivot's index (`holder`), its `mass`, and the indices rounded up (`winners`).
    """

    def round_pair(state: Column, candidate_index: Column) -> Column:
        pivot = get(candidates, state.holder)
        candidate = get(candidates, candidate_index)
        total_mass = state.mass + candidate.mass
        max_mass = least(pivot.unit.stake, total_mass)
        min_mass = total_mass - least(candidate.unit.stake, total_mass)
        uniform = shiftrightunsigned(
            xxhash64(candidate.unit.draw, lit(level)), 11
        ) / float(2**53)
        is_pivot_selected = uniform * (max_mass - min_mass) < state.mass - min_mass

        def update_state(selected_index: Column) -> Column:
            other_index = state.holder + candidate_index - selected_index
            unit_size = get(candidates, selected_index).unit.stake
            rounded_up_state = _rounding_state(
                other_index,
                total_mass - unit_size,
                concat(state.winners, array(selected_index)),
            )
            return when(total_mass >= unit_size, rounded_up_state).otherwise(
                _rounding_state(selected_index, total_mass, state.winners)
            )

        return let(
            when(is_pivot_selected, state.holder).otherwise(candidate_index),
            update_state,
        )

    candidate_indices = F.filter(
        sequence(lit(0), size(candidates) - 1), lambda i: i > 0
    )
    initial_state = _rounding_state(
        lit(0), candidates[0].mass, array().cast("array<int>")
    )
    return aggregate(candidate_indices, initial_state, round_pair)


def _rounding_state(
    pivot_index: Column, mass: Column, rounded_up_indices: Column
) -> Column:
    return struct(
        pivot_index.alias("holder"),
        mass.alias("mass"),
        rounded_up_indices.alias("winners"),
    )
