"""Bin-pack document pieces into sequences with an island-model genetic algorithm.

Pieces are ranked by length and assigned round-robin to shards, so each shard has a bounded size and
the same length distribution as the corpus. Several islands, run as Spark tasks, evolve packings for
each shard. Between epochs, a shuffle migrates each island's best packing to the next island in the
ring. The search uses only lengths; pieces are joined to their placements once at the end.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from curbrate.llm.batches import run_bounds, limit_arrow_batch_size
from curbrate.llm.bin_evolution import Island, cost
from curbrate.operators.ordering import with_row_index
from curbrate.session import get_shuffle_partitions
from curbrate.workspace import materialize, scaffolding

# Each island has one row with its shard's `lengths`, plus one row per `packing` in its population.
_ISLANDS_SCHEMA = "shard long, island int, lengths array<int>, packing array<int>"
_PLACEMENTS_SCHEMA = "row_index long, sequence_id long, offset long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings. An island stops early once a lower bound proves its best packing optimal."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    births_per_epoch: int = 20
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Pack `pieces` by `length` into as few sequences of size `capacity` as the search can find.

    Returns all input rows and columns plus `sequence_id` and `offset`, overwriting any existing
    columns with those names. Pieces are contiguous from offset 0. No shard uses more sequences than
    best-fit decreasing would, and the result is independent of row order and partitioning.

    A piece of length `capacity` or more gets its own sequence, and null or negative lengths count
    as 0. Duplicate rows are placed separately, and empty input returns no rows.
    """
    clamped_length = least(greatest("length", lit(0)), lit(capacity)).cast("int")
    sized_df = pieces.select(struct("*").alias("row"), clamped_length.alias("room"))
    with scaffolding(pieces.sparkSession, "packed-pieces") as persist_result:
        with limit_arrow_batch_size(pieces.sparkSession):
            sized_df = materialize(sized_df, "pieces")
        num_full, num_pieces = sized_df.agg(
            count_if(col("room") == capacity), count("*")
        ).first()
        ranked_df = with_row_index(
            sized_df.withColumn("tie", xxhash64(to_json("row"))),
            [desc("room"), asc("tie")],
        )
        num_shards = max(1, -(-(num_pieces - num_full) // config.shard_pieces))
        search = _PackingSearch(
            capacity, config, first_rank=num_full, shards=num_shards
        )
        packed_df = ranked_df.join(
            _compute_placements(ranked_df, search), "row_index", "left"
        ).select(
            col("row")
            .withField("sequence_id", coalesce("sequence_id", "row_index"))
            .withField("offset", zeroifnull("offset"))
            .alias("row")
        )
        return persist_result(packed_df.select("row.*"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Combine packed `tokenize_documents` output into `ids` and piece `lengths` per sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), expr("pieces.length AS lengths")
    )


@dataclass(frozen=True)
class _PackingSearch:
    """Sharded packing search. Item `i` of shard `s` has rank `first_rank + i * shards + s`."""

    capacity: int
    evolution: EvolutionConfig
    first_rank: int
    shards: int

    def breed(self, rows: pa.Table, epoch: int) -> pa.Table:
        config = self.evolution
        shard_id = rows["shard"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths, population = _unpack_population(rows)
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        island = Island(lengths, self.capacity, rng)
        population = island.evolve(
            population or island.found(config.population),
            config.population,
            config.births_per_epoch,
        )
        packings = [None, *population, population[0]]
        num_local_rows = len(packings) - 1
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": pa.array(
                    [island_id] * num_local_rows + [(island_id + 1) % config.islands],
                    pa.int32(),
                ),
                "lengths": pa.array(
                    [lengths] + [None] * num_local_rows, pa.list_(pa.int32())
                ),
                "packing": pa.array(packings, pa.list_(pa.int32())),
            }
        )

    def best_places(self, rows: pa.Table) -> pa.Table:
        """Return a shard's best packing as `_PLACEMENTS_SCHEMA` rows.

        Each sequence's id is the rank of its first piece.
        """
        lengths, population = _unpack_population(rows)
        best_packing = min(population, key=lambda candidate: cost(candidate, lengths))
        items = np.argsort(best_packing, kind="stable")
        bounds = run_bounds(best_packing[items])
        sequence_starts = np.repeat(bounds[:-1], np.diff(bounds))
        prefix_sums = np.cumsum(lengths[items], dtype=np.int64) - lengths[items]
        ranks = self.first_rank + items * self.shards + rows["shard"][0].as_py()
        return pa.table(
            {
                "row_index": ranks,
                "sequence_id": ranks[sequence_starts],
                "offset": prefix_sums - prefix_sums[sequence_starts],
            }
        )


def _compute_placements(ranked_df: DataFrame, search: _PackingSearch) -> DataFrame:
    islands_df = (
        ranked_df.filter(col("room") < search.capacity)
        .groupBy(
            ((col("row_index") - search.first_rank) % search.shards).alias("shard")
        )
        .agg(sort_array(collect_list("room"), asc=False).alias("lengths"))
        .withColumn("island", explode(lit(list(range(search.evolution.islands)))))
        .withColumn("packing", lit(None).cast("array<int>"))
    )
    for epoch in range(search.evolution.epochs):
        islands_df = _run_epoch(islands_df, search, epoch)
    return islands_df.groupBy("shard").applyInArrow(
        lambda rows: search.best_places(rows), _PLACEMENTS_SCHEMA
    )


def _run_epoch(islands_df: DataFrame, search: _PackingSearch, epoch: int) -> DataFrame:
    # Islands are small but CPU-intensive, so Spark must not coalesce their partitions by size.
    num_partitions = min(
        get_shuffle_partitions(islands_df.sparkSession),
        search.shards * search.evolution.islands,
    )
    grouped = islands_df.repartition(num_partitions, "shard", "island").groupBy(
        "shard", "island"
    )
    return grouped.applyInArrow(lambda rows: search.breed(rows, epoch), _ISLANDS_SCHEMA)


def _unpack_population(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the lengths and packings, sorting the packings so shuffle order has no effect."""
    packings = [packing.values.to_numpy() for packing in rows["packing"].drop_null()]
    return rows["lengths"].drop_null()[0].values.to_numpy(), sorted(packings, key=bytes)
