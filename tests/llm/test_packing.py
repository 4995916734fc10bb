"""Test token ids against the reference tokenizer and both packers against best-fit decreasing."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbrate.llm.bin_evolution import Island, bin_count_lower_bound
from curbrate.llm.genetic_packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_pieces,
)
from curbrate.llm.queries import packed_sequences, packing_layout, token_shard_contents
from curbrate.llm.tables import read_table
from curbrate.llm.token_shards import (
    best_fit_decreasing,
    read_token_shards,
    write_token_shards,
)
from curbrate.llm.tokens import BatchEncoder, tokenize_documents
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
    table,
    get_tokenizer_path,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　aé1.'😀—",
    "  ",
    "\n\n",
    "'s",
    "word",
    "<|endoftext|>",
]
LENGTHS = st.lists(st.integers(1, 20), min_size=1, max_size=60)
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(Random(n), n * n) for n in range(25))]
    ),
    (None, "no id"),
]
ROWS += [
    (99, " a" * 63),
    (99, " a" * 63),
    (100, " a" * 64),
    (101, generate_text(Random(0), 30_000)),
]


def reference_best_fit(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def reference_chunks(rows, max_length: int, eos_id: int, short_first: bool) -> Counter:
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), eos_id], "<u4")
        first_length = (
            (len(ids) % max_length or max_length) if short_first else max_length
        )
        starts = [0, *range(first_length, len(ids), max_length)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            chunks[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1
    return chunks


def assert_contiguous(packed_df, capacity: int, *key_cols: str) -> int:
    """Assert chunks are contiguous from offset 0 and fit `capacity`; return the sequence count."""
    end_offsets = Counter()
    for *key, offset, length in collect_sorted_rows(
        packed_df, *key_cols, "offset", "length"
    ):
        assert offset == end_offsets[tuple(key)] and offset + length <= capacity
        end_offsets[tuple(key)] += length
    return len(end_offsets)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    encoder = BatchEncoder(get_tokenizer_path(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)))
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [reference_token_ids(text, name) for text in texts]

    check_encoding()


def test_special_tokens_are_parsed_unless_names_as_text_is_set(spark):
    docs = make_documents_df(spark, [(1, "a <|endoftext|> b")])
    ids = np.array([64, 220, 50256, 275, 2], "<u4")
    assert collect_sorted_rows(packing_layout(docs), "length", "ids_crc32") == [
        (5, zlib.crc32(ids))
    ]
    (literal_chunk,) = tokenize_documents(docs, 64, 2, names_as_text=True).collect()
    assert literal_chunk.length == 10 and 50256 not in np.frombuffer(
        literal_chunk.ids, "<u4"
    )


@given(LENGTHS)
def test_segment_tree_best_fit_matches_reference(lengths):
    offsets = best_fit_decreasing(np.array(lengths), 20)
    assert sorted(np.bincount(offsets // 20, lengths)) == reference_best_fit(
        lengths, 20
    )


@settings(deadline=None)
@given(LENGTHS)
def test_evolution_respects_capacity_and_is_no_worse_than_best_fit(lengths):
    lengths = np.sort(lengths)[::-1]
    island = Island(lengths, 20, np.random.default_rng(0))
    population = island.evolve(island.found(4), 4, births=15)
    for packing in population:
        loads = np.bincount(packing, lengths)
        assert 0 < loads.min() and loads.max() <= 20
    assert (
        bin_count_lower_bound(lengths, 20)
        <= population[0].max() + 1
        <= len(reference_best_fit(lengths, 20))
    )


def test_crossover_injects_whole_bin_and_removes_overlapping_bins():
    island = Island(np.array([6, 5, 4, 3, 2]), 10, np.random.default_rng(0))
    child = island.cross(
        father=np.array([0, 1, 0, 2, 1]), mother=np.array([0, 1, 1, 0, 2])
    )
    assert child[0] == child[2] >= 0 and child[3] < 0


def test_genetic_packing_beats_best_fit_regardless_of_partitioning(spark):
    lengths = np.random.default_rng(0).integers(250, 500, 240).tolist()
    chunks_df = table(spark, "id long, length long", enumerate(lengths))
    packed_df = pack_pieces(chunks_df, 1024, EvolutionConfig(shard_pieces=120))
    assert (
        assert_contiguous(packed_df, 1024, "sequence_id")
        <= len(reference_best_fit(lengths, 1024)) - 3
    )
    repacked_df = pack_pieces(
        chunks_df.repartition(5), 1024, EvolutionConfig(shard_pieces=120)
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_packed_sequences_preserve_all_tokens(spark):
    packed_df = pack_pieces(
        tokenize_documents(make_documents_df(spark, ROWS), 64, end_id=2), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    )
    assert actual == reference_chunks(ROWS, 64, 2, short_first=True)
    assert assert_contiguous(packed_df, 64, "sequence_id") == len(sequences)


def test_edge_case_lengths_and_conflicting_columns(spark):
    rows = [(length, "x", "x", "x") for length in (None, -1, 0, 4, 6, 25)]
    chunks_df = table(spark, "length int, offset string, row string, tie string", rows)
    packed_df = pack_pieces(chunks_df, 10)
    assert packed_df.columns == ["length", "offset", "row", "tie", "sequence_id"]
    assert collect_sorted_rows(packed_df.groupBy("sequence_id").count(), "count") == [
        (1,),
        (5,),
    ]


@pytest.mark.parametrize("end_id, id_type", [(50256, np.uint16), (70_000, np.uint32)])
def test_shards_contain_all_tokens_and_segment_metadata(
    spark, tmp_path, end_id, id_type
):
    manifest_df = write_token_shards(
        make_documents_df(spark, ROWS), str(tmp_path), 64, end_id
    )
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "000000-0000-lost.ids.npy").write_text("half a file")
    segments_df = read_token_shards(manifest_df)
    actual = Counter(
        collect_sorted_rows(segments_df, "doc_id", "piece", "start", "length", "ids")
    )
    assert actual == reference_chunks(ROWS, 64, end_id, short_first=False)

    for shard in manifest_df.collect():
        prefix = tmp_path / shard.path.rpartition("/")[2]
        ids = np.load(f"{prefix}.ids.npy", mmap_mode="r")
        metadata = np.load(f"{prefix}.segments.npz")
        lengths = np.diff(metadata["cu_seqlens"])
        assert ids.dtype == id_type and ids.shape == (shard.sequences, 64)
        assert metadata["position_ids"].ravel().tolist() == [
            i for n in lengths for i in range(n)
        ]
        assert (ids.ravel()[np.repeat(metadata["piece"] < 0, lengths)] == end_id).all()
        assert shard.sequences == len(
            reference_best_fit(lengths[metadata["piece"] >= 0], 64)
        )


def test_empty_input(spark, tmp_path):
    docs = make_documents_df(spark, [])
    assert pack_pieces(tokenize_documents(docs, 8, 2), 8).count() == 0
    assert read_token_shards(write_token_shards(docs, str(tmp_path))).count() == 0


@pytest.mark.parametrize(
    "query, cutting, sequence",
    [
        (packed_sequences, (1024, 2, True), ["sequence_id"]),
        (token_shard_contents, (2048, 50256, False), ["shard", "row"]),
    ],
)
def test_queries_match_reference(spark, sample_dir, query, cutting, sequence):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*fields, zlib.crc32(ids)) for *fields, ids in reference_chunks(rows, *cutting)
    ]
    packed_df = query(spark, sample_dir)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert_contiguous(packed_df, cutting[0], *sequence)
