"""Queries that run each operator with production parameters on a full table in a corpus directory.

Large outputs (texts, token ids, files) are returned as digests.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from curbrate.llm.boilerplate import remove_boilerplate
from curbrate.llm.capture_index import build_capture_index
from curbrate.llm.chat import with_text_parts, compute_chat_digests, format_chats
from curbrate.llm.embedding_dedup import cluster_embeddings
from curbrate.llm.filter_audit import audit_filters
from curbrate.llm.genetic_packing import pack_pieces
from curbrate.llm.identifiers import KINDS
from curbrate.llm.importance import resample
from curbrate.llm.mixing import assign_cyclic_weights, plan_mix
from curbrate.llm.quality import evaluate_quality
from curbrate.llm.sanitising import sanitise
from curbrate.llm.simhash import cluster_by_simhash
from curbrate.llm.tables import read_embeddings, read_table
from curbrate.llm.token_shards import read_token_shards, write_token_shards
from curbrate.llm.tokens import tokenize_documents
from curbrate.llm.top_k_search import build_index, quantise_embeddings, search
from curbrate.llm.warc import read_archives, write_archives
from curbrate.llm.word_features import FeatureSpace
from curbrate.workspace import materialize, new_work_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
SEQUENCE_TOKENS = 1024
END_ID = 2

# DuckDB reference implementations of two queries, used as documentation and in tests.
TOP_MATCHES_SQL = Path(__file__).with_name("top_matches.sql").read_text()
FILTER_INTERACTIONS_SQL = (
    Path(__file__).with_name("filter_interactions.sql").read_text()
)


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Run `plan_mix` on `docs` with the production weights and volume."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, max_copies=2
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack `docs` into production sequences and return each piece's position and token checksum."""
    pieces = tokenize_documents(docs, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def audit_chats(conversations: DataFrame) -> DataFrame:
    """Format text-only `conversations` and summarise them with `compute_chat_digests`."""
    return compute_chat_digests(format_chats(with_text_parts(conversations)))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, cluster and keep flag at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(read_embeddings(spark, data_dir), threshold=0.9)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix takes from each document."""
    plan = plan_production_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return each page's capture index entry."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_work_folder(spark, "archives")
    )
    fields = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return build_capture_index(read_archives(archives, with_payload=False)).select(
        *(f"capture.{name}" for name in fields),
        "url_key",
        "timestamp",
        "position",
        "capture_no",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_layout` of all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token shards and return the pieces read back from them."""
    docs = read_table(spark, data_dir, "documents")
    segments = read_token_shards(
        write_token_shards(docs, new_work_folder(spark, "token-shards"))
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts and span hash, all spans, and sanitised text hash."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("text", 256).alias("sanitised_sha256"),
    )


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and outlier test."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    decisions = evaluate_quality(read_table(spark, data_dir, "documents"))
    return decisions.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources and count the removed lines per document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors in the table by inner product."""
    vectors = quantise_embeddings(read_embeddings(spark, data_dir), scale=256)
    index = materialize(build_index(vectors), "block-index")
    return search(index, vectors.filter(col("vec_id") % 50 == 0), k=5)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark texts, and its rank if in the 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    space = FeatureSpace(buckets=10_000, longest_run=1)
    resampled = resample(docs, target, percent=10, min_words=20, seed=2024, space=space)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five standard filters removes, per source, in all 120 orderings."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels)
