"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last

from curbrate.llm.chat import with_text_parts, compute_chat_digests, format_chats
from curbrate.llm.chat_template import Transcript, parse_turns, unescape
from curbrate.llm.content_parts import PART_SCHEMA, TokenCosts
from curbrate.llm.queries import audit_chats
from curbrate.llm.tables import read_table
from tests.builders import collect_sorted_rows
from tests.llm.corpus import reference_token_ids, table, with_conflicting_columns

FRAGMENTS = [*"<[]\\/s>\n😀", "</s>", "[INST]", "[/INST]", "INST]"]
FRAGMENTS += ["[ROLE]", "[SAYS]", "<image:1>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | TEXTS


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(ROLES, st.lists(TEXTS))))
def test_text_cannot_inject_template_markers_even_across_parts(turns):
    transcript = Transcript(TokenCosts())
    for role, texts in turns:
        transcript.add_turn(role, [{"type": "text", "text": text} for text in texts])
    formatted = transcript.text()
    expected = [(role, "".join(texts)) for role, texts in turns]
    assert list(parse_turns(formatted)) == expected and "<image:" not in formatted
    loss_texts = [
        unescape(formatted[span["start"] : span["end"]])
        for span in transcript.loss_spans
    ]
    assert loss_texts == [
        text for role, text in expected if role == "assistant" and text
    ]


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "Is "},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "audio", "seconds": float("nan")},
        {"type": "unknown", "text": " a cat?"},
    ]
    answer = [
        {"text": "See "},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"text": "."},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns_df = table(
        spark, f"conv_id long, turn int, role string, parts array<{PART_SCHEMA}>", rows
    )
    chat = format_chats(turns_df).first()

    assert chat.text == (
        "<s>[INST]Is <image:1><audio:2><audio:3> a cat?[/INST]"
        "[REPLY]See <document:4>.</s>[INST][/INST]"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["See ", "."]
    assert [
        (chat.text[a.start : a.end], a.uri, a.tokens) for a in chat.attachments
    ] == [
        ("<image:1>", "cat.png", 6),
        ("<audio:2>", "purr.wav", 38),
        ("<audio:3>", None, 1),
        ("<document:4>", "cats.pdf", 512),
    ]
    text_chunks = ["<s>[INST]Is ", " a cat?[/INST][REPLY]See ", ".</s>[INST][/INST]"]
    first_len, second_len, third_len = (
        len(reference_token_ids(chunk)) for chunk in text_chunks
    )
    token_starts = [
        first_len,
        first_len + 6,
        first_len + 44,
        first_len + 45 + second_len,
    ]
    assert [attachment.token_start for attachment in chat.attachments] == token_starts
    assert chat.n_tokens == token_starts[-1] + 512 + third_len


def test_edge_case_turns(spark):
    long_text = "</s>é" * 100_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 0, None, None),
        (None, 0, "tool", "b"),
    ]
    rows += [
        (None, 0, "tool", "a"),
        (None, -3, "assistant", "x"),
        (None, -3, "assistant", "x"),
    ]
    turns_df = with_text_parts(
        with_conflicting_columns(table(spark, "conversations", rows))
    )
    turns_text = (
        f"assistant\nx\nassistant\nx\ntool\na\ntool\nb\n\n\nassistant\n{long_text}\n"
    )
    (digest,) = collect_sorted_rows(compute_chat_digests(format_chats(turns_df)))
    assert digest[:5] == (
        None,
        6,
        sha256_hex(turns_text),
        len(long_text) + 2,
        sha256_hex(f"xx{long_text}"),
    )


def test_long_conversation_is_split_into_bounded_segments(spark):
    rows = [(7, turn, "assistant", f"{turn},") for turn in range(900)]
    turns_df = with_text_parts(table(spark, "conversations", rows[::-1]))
    formatted_df = format_chats(turns_df, segment_turns=100, segment_chars=400)
    assert max(len(text) for (text,) in collect_sorted_rows(formatted_df, "text")) < 420
    (digest,) = compute_chat_digests(formatted_df).collect()
    assert (digest.n_turns, digest.loss_sha256) == (
        900,
        sha256_hex("".join(row[3] for row in rows)),
    )


@pytest.mark.parametrize(
    "segment_turns, segment_chars", [(1024, 2**22), (3, 40), (2**40, 1)]
)
def test_concatenated_segments_match_unsplit_transcript(
    spark, segment_turns, segment_chars
):
    parts = [
        {"type": "text", "text": "see"},
        {"type": "image", "width": 28, "height": 56},
    ]
    turn_numbers = [-5, 0, 1, 2, 1023, 1024, 9000, None]
    rows = [
        (1, turn, ("user", "assistant")[i % 2], parts)
        for i, turn in enumerate(turn_numbers)
    ]
    schema = f"conv_id long, turn int, role string, parts array<{PART_SCHEMA}>"
    renumbered_df = table(
        spark, schema, [(1, i, *row[2:]) for i, row in enumerate(rows)]
    )
    unsplit_df = format_chats(renumbered_df)
    limits = {"segment_turns": segment_turns, "segment_chars": segment_chars}
    split_df = format_chats(table(spark, schema, rows), **limits)

    segments = split_df.orderBy(asc_nulls_last("segment"), "overflow").collect()
    assert len(segments) > 1 and not any(segment.is_whole for segment in segments)
    assert [("".join(row.text for row in segments), True)] == collect_sorted_rows(
        unsplit_df, "text", "is_whole"
    )
    assert collect_sorted_rows(compute_chat_digests(split_df)) == collect_sorted_rows(
        compute_chat_digests(unsplit_df)
    )


def test_audit_matches_directly_hashed_turns(spark, sample_dir):
    conversations_df = read_table(spark, sample_dir, "conversations")
    expected = []
    for conv_id, rows in groupby(collect_sorted_rows(conversations_df), itemgetter(0)):
        turns = [(role, text or "") for *_, role, text in rows]
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(turns_text),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    assert [
        row[:5] for row in collect_sorted_rows(audit_chats(conversations_df))
    ] == expected


def test_empty_input(spark):
    assert (
        compute_chat_digests(
            format_chats(with_text_parts(table(spark, "conversations", [])))
        ).count()
        == 0
    )
