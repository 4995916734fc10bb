"""Format multimodal conversations (text, images, audio and documents) for training."""

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lag,
    lead,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType

from curbrate.llm.batches import Batches
from curbrate.llm.chat_template import Transcript, parse_turns, unescape
from curbrate.llm.content_parts import ATTACHMENT_TYPES, PART_SCHEMA, TokenCosts
from curbrate.llm.tokens import WINDOW_BYTES, BatchEncoder, resolve_tokenizer_path

_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_ATTACHMENT_FIELDS = {
    "type": pa.string(),
    "uri": pa.string(),
    **_SPAN_FIELDS,
    "token_start": pa.int64(),
    "tokens": pa.int64(),
}
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "overflow": pa.int64(),
        "is_whole": pa.bool_(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "attachments": pa.list_(pa.struct(_ATTACHMENT_FIELDS)),
        "n_tokens": pa.int64(),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_attachments": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_PARTIAL_DIGESTS_SCHEMA = _FORMATTED_SCHEMA.append(
    pa.field("digest", pa.struct(_DIGESTS_SCHEMA))
)
_ROWS_PER_BATCH = 1024


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Add or replace the `parts` column with a single text part built from `text`."""
    values = {"type": lit("text"), "text": coalesce("text", lit(""))}
    fields = (
        values.get(name, lit(None)).alias(name)
        for name in DataType.fromDDL(PART_SCHEMA).names
    )
    return turns_df.withColumn("parts", array(struct(*fields).cast(PART_SCHEMA)))


def format_chats(
    turns_df: DataFrame,
    costs: TokenCosts = TokenCosts(),
    tokenizer_path: str | None = None,
    segment_turns: int = 1024,
    segment_chars: int = 2**22,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `parts` (`PART_SCHEMA` array).

    Returns one row per conversation with `n_turns`, `text`, `loss_spans`, ordered `attachments`,
    and `n_tokens`, the count after expanding each placeholder at its `token_start`. Very long
    conversations are split into several rows with `is_whole` false, sequenced by `segment` (nulls
    last) and `overflow`. Each segment covers `segment_turns` turn numbers and can run in a separate
    task. It overflows into a new row once its text reaches `segment_chars`, always at a turn
    boundary. Concatenating the rows' texts gives the full transcript, and their counts are additive.

    Null roles, parts and texts are treated as empty. Rows with a null `conv_id` form one
    conversation. Null turn numbers sort last, ties are broken by role and parts, and duplicate rows
    become repeated turns. Other columns are ignored. Empty input gives empty output.
    """
    resolved_path = resolve_tokenizer_path(tokenizer_path)

    def format_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        segments = _format_segments(_iter_rows(batches), costs, segment_chars)
        encoder = None
        for first_segment in segments:
            buffer, buffered_chars = [], 0
            for segment in chain([first_segment], segments):
                buffer.append(segment)
                if (
                    buffered_chars := buffered_chars + len(segment["text"])
                ) >= WINDOW_BYTES:
                    break
            _count_tokens(
                buffer,
                encoder := encoder or BatchEncoder(resolved_path, names_as_text=True),
            )
            yield pa.RecordBatch.from_pylist(buffer, _FORMATTED_SCHEMA)

    segment = floor(col("turn") / segment_turns).alias("segment")
    segmented_df = turns_df.select(
        col("conv_id").cast("long"), segment, "turn", "role", "parts"
    )
    sort_cols = ("conv_id", "segment", "notice", "turn", "role", "parts")
    return (
        segmented_df.unionByName(
            _build_segment_context(segmented_df), allowMissingColumns=True
        )
        .repartition("conv_id", "segment")
        .sortWithinPartitions(*map(asc_nulls_last, sort_cols))
        .mapInArrow(format_partition, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def compute_chat_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted chats and compute per-conversation counts and checksums for auditing.

    `turns_sha256` covers the role and text of every turn, each followed by a newline. `loss_chars`
    and `loss_sha256` cover the unescaped text in the loss spans. Single-row conversations are
    hashed before the shuffle. Hashing is sequential, so each multi-row conversation is streamed
    through one task, which holds only a few of its rows in memory at a time.
    """

    def digest_unsplit_chats(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _build_digest_row(row) if row["is_whole"] else row
                for row in _iter_rows([batch])
            ]
            yield pa.RecordBatch.from_pylist(rows, _PARTIAL_DIGESTS_SCHEMA)

    def get_or_compute_digest(conv_id: int | None, rows: Iterator[dict]) -> dict:
        first_row = next(rows)
        return first_row["digest"] or _compute_digest(conv_id, chain([first_row], rows))

    def finalize_digests(batches: Batches) -> Iterator[pa.RecordBatch]:
        digests = starmap(
            get_or_compute_digest, groupby(_iter_rows(batches), itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _DIGESTS_SCHEMA)

    return (
        formatted_df.mapInArrow(
            digest_unsplit_chats, from_arrow_schema(_PARTIAL_DIGESTS_SCHEMA)
        )
        .repartition("conv_id")
        .sortWithinPartitions(*map(asc_nulls_last, ("conv_id", "segment", "overflow")))
        .mapInArrow(finalize_digests, from_arrow_schema(_DIGESTS_SCHEMA))
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _build_segment_context(segmented_df: DataFrame) -> DataFrame:
    """Build a context row for each segment of a multi-segment conversation.

    `notice` records whether the segment is first or last, and how many attachments precede it.
    """
    attachment_count = array_size(
        F.filter("parts.type", lambda kind: kind.isin(*ATTACHMENT_TYPES))
    )
    window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("segment"))
    context = struct(
        lag("attached").over(window).isNull().alias("opens"),
        lead("attached").over(window).isNull().alias("closes"),
        (F.sum("attached").over(window) - col("attached")).alias("attached_before"),
    )
    return (
        segmented_df.groupBy("conv_id", "segment")
        .agg(zeroifnull(F.sum(attachment_count)).alias("attached"))
        .select("conv_id", "segment", context.alias("notice"))
        .where("NOT (notice.opens AND notice.closes)")
    )


def _format_segments(
    rows: Iterator[dict], costs: TokenCosts, segment_chars: int
) -> Iterator[dict]:
    for (conv_id, segment), turns in groupby(rows, itemgetter("conv_id", "segment")):
        turn, overflow = next(turns), 0
        is_first, is_last, attachment_offset = (
            turn["notice"].values() if turn["notice"] else (True, True, 0)
        )
        turn = next(turns) if turn["notice"] else turn
        while turn:
            transcript = Transcript(costs, is_first, attachment_offset)
            while turn and (not transcript.turns or transcript.length < segment_chars):
                transcript.add_turn(turn["role"] or "", turn["parts"] or ())
                turn = next(turns, None)
            yield {
                "conv_id": conv_id,
                "segment": segment,
                "overflow": overflow,
                "opens": is_first,
                "closes": is_last and not turn,
                "is_whole": is_first and is_last and not turn,
                "n_turns": transcript.turns,
                "text": transcript.text(),
                "loss_spans": transcript.loss_spans,
                "attachments": transcript.attachments,
            }
            is_first = False
            overflow = overflow + 1
            attachment_offset = attachment_offset + len(transcript.attachments)


def _count_tokens(segments: list[dict], encoder: BatchEncoder) -> None:
    """Set `n_tokens` and `token_start` in place by tokenizing the text between placeholders.

    A turn's opening bracket may share a token with the preceding marker, so at a segment boundary
    it is counted with the previous segment.
    """
    text_chunks = []
    for segment in segments:
        text = segment["text"] if segment["closes"] else segment["text"] + "["
        starts = [
            int(not segment["opens"]),
            *(span["end"] for span in segment["attachments"]),
        ]
        ends = [*(span["start"] for span in segment["attachments"]), None]
        text_chunks += (text[start:end] for start, end in zip(starts, ends))
    token_counts = iter(np.diff(encoder.encode(pa.array(text_chunks))[1]).tolist())
    for segment in segments:
        total_tokens = next(token_counts)
        for attachment in segment["attachments"]:
            attachment["token_start"] = total_tokens
            total_tokens += attachment["tokens"] + next(token_counts)
        segment["n_tokens"] = total_tokens


def _build_digest_row(chat: dict) -> dict:
    return {
        "conv_id": chat["conv_id"],
        "digest": _compute_digest(chat["conv_id"], [chat]),
    }


def _compute_digest(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = Counter(n_turns=0, loss_chars=0)
    for segment in segments:
        for role, text in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_attachments"] += len(segment["attachments"])
        totals["n_tokens"] += segment["n_tokens"]
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **hashes}
