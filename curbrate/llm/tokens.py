"""Turning texts into token ids, and cutting them into pieces that fit a sequence."""

import os
import re
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from curbrate.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    with_memory_release,
    slices_by_size,
    rebatch_by_text_size,
)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
WINDOW_BYTES = 8 * 2**20

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_CACHE_BYTES = 6 * 2**20
_BYTES_PER_CALL = 2**16
_WORDS_PER_TEXT = 128
# The lead bytes with which white space beyond ASCII begins in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BEGINS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), _UNICODE_SPACE_LEAD_BYTES
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.encode()))


def resolve_tokenizer_path(path: str | None) -> str:
    """`path`, or else the byte-level BPE in `TOKENIZER_DIR`. Every executor must have the file."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)


class BatchEncoder:
    """Encodes many texts at once, to the ids that the tokenizer itself gives them.

    It reads the name of a special token in a text as that token, unless `names_as_text`.

    Byte-level BPE never merges across the space or line feed before a word, nor a letter with the
    punctuation after it. With such a tokenizer, texts are cut there and each distinct word is
    encoded once, which gives the same ids sooner.
    """

    def __init__(self, path: str, names_as_text: bool = False):
        self._tokenizer = tokenizer = _load_tokenizer(path)
        tokenizer.encode_special_tokens = names_as_text
        added = tokenizer.get_added_tokens_decoder().values()
        self._names = [] if names_as_text else [token.content for token in added]
        vocabulary = tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_words = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
            and not tokenizer.pre_tokenizer.add_prefix_space
            and all(token.special for token in added)
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all `texts`, none of them null, end to end, and the bounds between texts."""
        texts = texts.cast(pa.string())
        if not self._by_words:
            return self._encode_whole(texts)
        # A name would be cut like any other word, so the few texts that hold one are left whole.
        has_name = np.any(
            [pc.match_substring_regex(texts, re.escape(n)) for n in self._names], 0
        )
        if not has_name.any():
            return self._encode_by_words(texts)
        cut = self._encode_by_words(texts.filter(~has_name))
        whole = self._encode_whole(texts.filter(has_name))
        both = pa.concat_arrays(
            [pa.ListArray.from_arrays(at, ids) for ids, at in (cut, whole)]
        )
        in_order = both.take(has_name.argsort(kind="stable").argsort())
        return in_order.flatten().to_numpy(), in_order.offsets.to_numpy().astype(
            np.int64
        )

    def _encode_by_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = get_bytes_and_offsets(texts)
        is_cut = _word_starts(data, text_bounds)
        is_cut[1:-1] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)

        known = len(self._words)
        coded = pa.concat_arrays(
            [self._words, _to_string_array(data, cuts)]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(coded.dictionary[known:])]
        )
        remembered = (
            get_bytes_and_offsets(coded.dictionary)[1].searchsorted(_CACHE_BYTES) - 1
        )
        self._words, self._word_ids = (
            coded.dictionary[:remembered],
            word_ids[:remembered],
        )
        ids = word_ids.take(coded.indices[known:])
        bounds = ids.offsets.to_numpy()[cuts.searchsorted(text_bounds)]
        return ids.flatten().to_numpy(), bounds.astype(np.int64)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words joined into longer texts, and tell their ids apart by the bytes covered."""
        data, bounds = get_bytes_and_offsets(words)
        begins_text = ~_word_starts(data, bounds)[bounds]
        begins_text[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_whole(_to_string_array(data, bounds[begins_text]))
        covered = np.cumsum(self._token_bytes[ids])
        return pa.ListArray.from_arrays(covered.searchsorted(bounds, side="right"), ids)

    def _encode_whole(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], [0]
        for some in slices_by_size(
            np.diff(get_bytes_and_offsets(texts)[1]) + 1, _BYTES_PER_CALL
        ):
            coded = self._tokenizer.encode_batch_fast(
                texts[some].to_pylist(), add_special_tokens=False
            )
            lengths += map(len, coded)
            ids.append(
                np.fromiter(chain.from_iterable(text.ids for text in coded), np.uint32)
            )
        return np.concatenate(ids), np.cumsum(lengths)


def select_texts(docs: DataFrame) -> DataFrame:
    """Just `doc_id` and `text`, which is empty instead of null."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def encode_pieces(
    batches: Batches,
    encoder: BatchEncoder,
    limit: int,
    end_id: int,
    short_piece_first: bool,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Per window of `plain_texts`: the `PIECES` without their ids, and those ids end to end."""
    for window in rebatch_by_text_size(batches, WINDOW_BYTES):
        ids, bounds = encoder.encode(window["text"].combine_chunks())
        totals = np.diff(bounds) + 1
        counts = -(-totals // limit)
        owners = np.repeat(np.arange(len(window)), counts)
        numbers = np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]
        lacking = (-totals % limit)[owners] if short_piece_first else 0
        starts = np.maximum(numbers * limit - lacking, 0)
        ends = np.minimum((numbers + 1) * limit - lacking, totals[owners])
        pieces = {
            "doc_id": window["doc_id"].combine_chunks().take(owners),
            "piece": numbers.astype(np.int32),
            "start": starts,
            "length": ends - starts,
        }
        yield pa.record_batch(pieces), np.insert(ids, bounds[1:], end_id)


def serialize_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Consecutive stretches of `ids`, each as little-endian unsigned 32-bit numbers."""
    offsets = pa.array(4 * np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.asarray(ids, "<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def tokenize_documents(
    docs: DataFrame,
    limit: int,
    end_id: int,
    tokenizer_path: str | None = None,
    names_as_text: bool = False,
) -> DataFrame:
    """Encode `docs` (`doc_id`, `text`), end each with `end_id`, and cut it into `PIECES`.

    Only a document of more than `limit` ids is cut. All its pieces but the first then have exactly
    `limit`. `start` counts the document's ids before a piece, and `ids` holds the piece's own as
    little-endian unsigned 32-bit numbers. With `names_as_text`, no text can spell a special token.

    A null or empty text is the end id alone. Ids may be null, repeated rows are each encoded, other
    columns are ignored, and no rows give none.
    """
    if limit < 1:
        raise ValueError("a piece must hold at least one token")
    path = resolve_tokenizer_path(tokenizer_path)

    def cut(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(path, names_as_text)
        for pieces, ids in encode_pieces(
            batches, encoder, limit, end_id, short_piece_first=True
        ):
            yield pieces.append_column(
                "ids", serialize_ids(ids, pieces["length"].to_numpy())
            )

    return select_texts(docs).mapInArrow(with_memory_release(cut), PIECES_SCHEMA)


def _load_tokenizer(path: str) -> Tokenizer:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    if isinstance(tokenizer.model, BPE):
        # This cache outlives its tokenizer, so a reused worker would grow with every task.
        tokenizer.model._resize_cache(0)
    return tokenizer


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each byte, and the end: is it a space or line feed that a word of its text follows?"""
    marks = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    marks[spaces] = _BEGINS_WORD[data[1:][spaces]]
    marks[bounds - 1] = False
    return marks


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))
