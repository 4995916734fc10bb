"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to generate candidates."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    sequence,
    transform,
    xxhash64,
)

from curbrate.llm.batches import Batches, limit_arrow_batch_size, rebatch_by_group
from curbrate.llm.components import EDGES_SCHEMA, label_components, build_star_edges
from curbrate.llm.golay import KEYS_SCHEMA, MAX_DISTANCE, GolayDecoder
from curbrate.llm.joins import document_key, salted_join, join_decisions
from curbrate.workspace import materialize, scaffolding

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_536
_ROWS_PER_BATCH = 200_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, including duplicates. A text with fewer than
    `shingle_words` words forms a single shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    hash_bytes = np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_BATCH]).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hash_bytes)).view(np.int64)[0])


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Cluster `docs` (`doc_id`, `text`) whose fingerprints are within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint`, `component_id` (the smallest id in the connected component) and
    `doc_key` for each row. No matching pair is missed. Fingerprints are deduplicated before the
    search, and buckets with more than `bucket_rows` of them are split rather than truncated.

    Null text is treated as empty, and all texts with no words share a cluster. Texts are never
    truncated. Duplicate rows are all returned. Rows with a null id are clustered normally;
    `component_id` is null only if every id in the cluster is null. Extra columns are ignored, and
    empty input yields empty output.
    """
    if (
        shingle_words < 1
        or not 0 <= max_distance <= MAX_DISTANCE
        or bucket_rows < 2**MAX_DISTANCE
    ):
        raise ValueError(
            "need shingle_words >= 1, max_distance from 0 to 3 and bucket_rows >= 8"
        )
    with scaffolding(docs.sparkSession, "simhash-groups") as persist_result:
        with limit_arrow_batch_size(docs.sparkSession):
            fingerprints = materialize(
                _compute_fingerprints(docs, shingle_words), "fingerprints"
            )
        nodes = materialize(
            fingerprints.groupBy(col("fingerprint").alias("node")).agg(
                F.min("doc_key.doc_id").alias("label"), count("*").alias("copies")
            ),
            "distinct-fingerprints",
        )
        keys = materialize(
            nodes.select("node").mapInArrow(_golay_keys, KEYS_SCHEMA), "golay-keys"
        )
        edges = (
            _split_oversized_buckets(keys, max_distance, bucket_rows)
            .repartition(xxhash64("bucket"))
            .sortWithinPartitions("bucket", "is_probe", "fingerprint")
            .mapInArrow(
                partial(_find_verified_edges, max_distance=max_distance), EDGES_SCHEMA
            )
        )
        clusters = nodes.join(label_components(edges, nodes), "node", "left").select(
            col("node").alias("fingerprint"),
            coalesce("component_id", "label").alias("component_id"),
            "copies",
        )
        clusters = materialize(clusters, "fingerprint-groups")
        clustered_docs = salted_join(
            fingerprints, clusters, "fingerprint", "copies", "doc_key"
        )
        return persist_result(
            clustered_docs.select(
                "doc_key.doc_id", "fingerprint", "component_id", "doc_key"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_simhash` cluster, with all its columns.

    Rows with the same id and text are deduplicated. Distinct texts are all kept if they tie for the
    smallest id in their cluster, or if every id in the cluster is null.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    duplicate_keys = materialize(
        clusters.groupBy("doc_key")
        .agg(count_if(is_canonical).alias("firsts"))
        .filter("firsts != 1"),
        "duplicates",
    )
    joined = join_decisions(docs, duplicate_keys, document_key())
    retained = joined.filter("firsts IS NULL").select("row")
    if not duplicate_keys.filter("firsts > 1").isEmpty():
        deduplicated = (
            joined.filter("firsts > 1")
            .groupBy("doc_key")
            .agg(first("row").alias("row"))
        )
        retained = retained.union(deduplicated.select("row"))
    return retained.select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield batch.set_column(1, "fingerprint", pa.array(fingerprints, pa.int64()))

    texts = docs.select(document_key().alias("doc_key"), col("text").cast("binary"))
    output_template = texts.select("doc_key", lit(0).cast("long").alias("fingerprint"))
    return texts.mapInArrow(hash_texts, output_template.schema)


def _golay_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
    decoder = GolayDecoder()
    for batch in batches:
        yield from decoder.keys(batch["node"].to_numpy()).to_batches()


def _split_oversized_buckets(
    keys: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Split buckets until none exceeds `bucket_rows`, ensuring near duplicates still share one.

    The bits that vary within a bucket are partitioned into `max_distance + 1` blocks. Near
    duplicates must match on at least one block, so each fingerprint goes to one sub-bucket per block.
    """
    completed = []
    while True:
        bucket_stats = keys.groupBy("bucket").agg(
            count("*").alias("size"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        oversized = materialize(
            bucket_stats.filter(col("size") > bucket_rows).select(
                "bucket",
                "size",
                _block_masks(col("varying"), max_distance + 1).alias("masks"),
            ),
            "crowded-buckets",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, keys)
        joined = salted_join(keys, oversized, "bucket", "size", "fingerprint", "left")
        completed.append(joined.filter("masks IS NULL").select(*keys.columns))
        sub_bucket = xxhash64(
            "bucket", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        rebucketed = joined.withColumn("mask", explode("masks")).withColumn(
            "bucket", sub_bucket
        )
        keys = materialize(rebucketed.select(*keys.columns), "divided-buckets")


def _block_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `num_blocks` masks."""
    bit_masks = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_mask)


def _find_verified_edges(
    batches: Batches, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Merge-join each home (non-probe) key with the later keys in its bucket, one offset at a time."""
    for keys in rebatch_by_group(batches, "bucket", _ROWS_PER_BATCH):
        buckets = keys["bucket"].to_numpy()
        fingerprints = keys["fingerprint"].to_numpy()
        home_indices = np.flatnonzero(~keys["is_probe"].to_numpy())
        remaining = (
            buckets.searchsorted(buckets[home_indices], side="right") - home_indices - 1
        )
        max_offset = remaining.max(initial=0)
        edge_buffer = []
        num_buffered = 0
        for offset in range(1, max_offset + 1):
            home_indices = home_indices[remaining >= offset]
            remaining = remaining[remaining >= offset]
            pairs = np.stack(
                [fingerprints[home_indices], fingerprints[home_indices + offset]]
            )
            is_match = (
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
            )
            edge_buffer.append(pairs[:, is_match])
            num_buffered += edge_buffer[-1].shape[1]
            if num_buffered >= _ROWS_PER_BATCH or offset == max_offset:
                yield build_star_edges(*np.concatenate(edge_buffer, axis=1))
                edge_buffer, num_buffered = [], 0
