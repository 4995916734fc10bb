"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Neither the index nor the queries have to fit on one machine, and nothing is broadcast. Queries are
partitioned into groups that fit in a task's memory, and the index into enough partitions (the
`share` column) to keep all tasks busy. A *tile* pairs one query group with one index partition,
which is streamed against it.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbrate.llm.batches import with_memory_release
from curbrate.llm.block_index import (
    BLOCKS_SCHEMA,
    HITS_SCHEMA,
    SHARD_WEIGHTS,
    cut_into_blocks,
    search_tiles,
)
from curbrate.session import get_shuffle_partitions
from curbrate.workspace import materialize, scaffolding

# Memory footprint of one hit, as an equivalent number of weights.
_HIT_WEIGHTS = 8


def quantise_embeddings(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Quantise each `embedding` as `floor(scale * x)`, clamped to the int64 range.

    Returns `vec_id` and `weights`. Vectors that are null or have a null or non-finite component are
    dropped. Other columns are ignored.
    """
    valid = embeddings.where(forall("embedding", lambda x: F.abs(x) < math.inf))
    weights = transform("embedding", lambda x: floor(x.cast("double") * float(scale)))
    return valid.select("vec_id", weights.alias("weights"))


def leading_term() -> Column:
    """Return a `build_index` sort key: the position and value of the largest-magnitude weight."""
    max_weight = array_max("weights")
    min_weight = array_min("weights")
    weight = when(max_weight.cast("double") + min_weight >= 0, max_weight).otherwise(
        min_weight
    )
    return struct(array_position("weights", weight), weight)


def build_index(
    vectors: DataFrame, block_size: int = 32, order: Column | str = "vec_id"
) -> DataFrame:
    """Build a `BLOCKS_SCHEMA` index of `vectors` (`vec_id`, `weights`) without a shuffle.

    Each partition is sorted by `order` and split into blocks. The order doesn't affect search
    results, but the more similar adjacent vectors are, the more blocks a search can prune. If ids
    are unrelated to content, sort by a topic or by `leading_term`.

    Rows with a null id, null weights or any null weight are dropped. Duplicate rows are kept.
    """
    if block_size < 1:
        raise ValueError("a block must hold at least one vector")
    valid = vectors.where(isnotnull("vec_id") & forall("weights", isnotnull)).select(
        size("weights").alias("width"),
        col("vec_id").cast("long"),
        col("weights").cast("array<long>"),
        (col(order) if isinstance(order, str) else order).alias("place"),
    )
    ordered = valid.sortWithinPartitions("width", "place", "vec_id").drop("place")
    return ordered.mapInArrow(
        partial(cut_into_blocks, block_size=block_size),
        from_arrow_schema(BLOCKS_SCHEMA),
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, group_size: int = 2**25
) -> DataFrame:
    """Return the top `k` documents for each query from a materialized `build_index` result.

    `queries` has `vec_id` and `weights`. Returns `query_id`, a 1-based `rank`, `vec_id` and
    `score`, the exact inner product. Ties go to the smaller `vec_id`, and a query never matches its
    own id. `group_size` is the approximate maximum number of query weights per task. It doesn't
    affect the results, but the index is shuffled once per query group.

    Shorter vectors are zero-padded, so an empty vector scores 0. Scores are clamped to the int64
    range. Queries containing any null are dropped. Identical queries are deduplicated, and distinct
    queries with the same id share one ranking. If there are fewer than `k` documents, all are
    returned. An empty index or query set produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    with scaffolding(spark, "top-matches") as persist_result:
        query_blocks = materialize(
            build_index(queries.select("vec_id", "weights").distinct()), "queries"
        )
        num_groups = math.ceil(
            _estimate_size(query_blocks, per_vector=k * _HIT_WEIGHTS) / group_size
        )
        num_cores = spark.sparkContext.defaultParallelism
        target_tasks = max(
            _estimate_size(index) // SHARD_WEIGHTS * num_groups, num_cores
        )
        num_index_parts = math.ceil(
            min(target_tasks, get_shuffle_partitions(spark)) / num_groups
        )
        num_tiles = num_index_parts * num_groups
        # The query side is small but heavily replicated, so repartition it before exploding.
        query_side = _replicate_blocks(
            _assign_round_robin(query_blocks, "group", num_groups).repartition(
                num_tiles
            ),
            "share",
            num_index_parts,
        )
        index_side = _replicate_blocks(
            _assign_round_robin(index, "share", num_index_parts), "group", num_groups
        )
        hits = (
            query_side.withColumn("is_index", lit(False))
            .unionByName(index_side.withColumn("is_index", lit(True)))
            .withColumn("tile", (col("share") * num_groups + col("group")).cast("int"))
            .repartitionById(min(num_tiles, 2 * get_shuffle_partitions(spark)), "tile")
            .sortWithinPartitions("tile", "is_index")
            .mapInArrow(
                with_memory_release(partial(search_tiles, k=k)),
                from_arrow_schema(HITS_SCHEMA),
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = hits.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )
        return persist_result(ranked.select("query_id", "rank", "vec_id", "score"))


def _estimate_size(blocks: DataFrame, per_vector: int = 0) -> int:
    num_weights = size("ids").cast("long") * (col("width") + per_vector)
    return blocks.agg(F.sum(num_weights)).first()[0] or 1


def _assign_round_robin(
    blocks: DataFrame, col_name: str, num_buckets: int
) -> DataFrame:
    counter = monotonically_increasing_id() + F.hash(spark_partition_id())
    return blocks.select(
        *BLOCKS_SCHEMA.names, pmod(counter, lit(num_buckets)).alias(col_name)
    )


def _replicate_blocks(blocks: DataFrame, col_name: str, num_replicas: int) -> DataFrame:
    return blocks.withColumn(col_name, explode(sequence(lit(0), lit(num_replicas - 1))))
