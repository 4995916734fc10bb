"""Character, word and line statistics for text. Words are delimited by ASCII whitespace."""

from collections import Counter
from collections.abc import Iterator
from string import ascii_uppercase, digits, punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from curbrate.llm.batches import Batches

_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3
# The top two bits of a UTF-8 continuation byte.
_CONTINUATION_BITS = 0b10


class TextStatistics(NamedTuple):
    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_punctuation: int  # ASCII punctuation, excluding symbols
    n_capitals: int  # A to Z
    n_digits: int
    n_lines: int  # non-blank lines
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words in any 3-gram that occurs more than once


def _byte_classes() -> np.ndarray:
    """Build a matrix with one byte mask per character count in `TextStatistics`."""
    values = np.arange(256)
    is_space, is_symbol, is_punct, is_upper, is_digit = (
        np.isin(values, list(characters.encode()))
        for characters in (whitespace, _SYMBOLS, punctuation, ascii_uppercase, digits)
    )
    is_word_char = (values >> 6 != _CONTINUATION_BITS) & ~is_space
    return np.array(
        [is_word_char, is_symbol, is_punct & ~is_symbol, is_upper, is_digit], int
    )


_BYTE_CLASSES = _byte_classes()


def compute_statistics(text: bytes) -> TextStatistics:
    """Compute the statistics of a UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    char_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_dup_lines = len(lines) - len(set(lines))
    return TextStatistics(
        len(words),
        *char_counts.tolist(),
        len(lines),
        n_dup_lines,
        _count_repeated_words(words)
    )


def with_statistics(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with the `TextStatistics` columns, treating null as empty."""
    stat_names = TextStatistics._fields

    def compute_partition_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [compute_statistics(text.as_py() or b"") for text in batch["text"]]
            stat_columns = np.array(stats, np.int64).reshape(-1, len(stat_names)).T
            base = batch.drop_columns("text")
            yield pa.record_batch(
                [*base.columns, *stat_columns], [*base.column_names, *stat_names]
            )

    template = texts.drop("text").withColumns(
        dict.fromkeys(stat_names, lit(0).cast("long"))
    )
    binary_texts = texts.withColumn("text", col("text").cast("binary"))
    return binary_texts.mapInArrow(compute_partition_stats, template.schema)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    repeats = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) - 1
    return int(np.count_nonzero(np.convolve(repeats, np.ones(_WINDOW_WORDS))))
