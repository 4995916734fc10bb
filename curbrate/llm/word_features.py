"""Feature hashing for unigrams and bigrams, with precomputed hashes for frequent features.

A feature's bucket is the CRC-32 of its bytes modulo the number of buckets. A few features, the
*head*, account for most of any corpus. Tasks receive a lookup table with the CRC state of each
frequent word, from which a bigram's CRC can be resumed, and the bucket of each frequent bigram.
Only the *tail* is hashed directly. Both paths give the same bucket, so the head only affects speed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from curbrate.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    with_memory_release,
    rebatch_by_text_size,
)
from curbrate.workspace import materialize, short_lived_work

_WINDOW_BYTES = 4 * 2**20
_MAX_HEAD_FEATURE_BYTES = 64
# Lowercases A-Z and maps non-alphanumeric ASCII bytes to zero.
_NORMALIZATION_TABLE = bytes(
    n if n > 0x7F or chr(n).isalnum() else 0 for n in range(256)
).lower()


@dataclass(frozen=True)
class FeatureSpace:
    """Hashing configuration for space-joined n-grams of up to `longest_run` words."""

    buckets: int = 10_000
    longest_run: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.buckets <= 2**22 or self.longest_run not in (1, 2):
            raise ValueError("need 1 to 2**22 buckets, and runs of up to 1 or 2 words")


class HeadVocabulary:
    """Lookup table of CRC states for frequent words and buckets for frequent bigrams."""

    def __init__(self, space: FeatureSpace, features: list[bytes]):
        ngrams = [feature.split(b" ") for feature in features]
        word_ids = {
            word: i
            for i, word in enumerate({word for ngram in ngrams for word in ngram})
        }
        bigrams = [ngram for ngram in ngrams if len(ngram) == 2]
        self.space = space
        self.words = pa.array(list(word_ids), pa.large_binary())
        self.states = np.fromiter(map(crc32, word_ids), np.int64)
        self.pairs = pa.array(
            [word_ids[a] * len(word_ids) + word_ids[b] for a, b in bigrams], pa.int64()
        )
        self.pair_buckets = np.array(
            [crc32(b" ".join(p)) % space.buckets for p in bigrams], np.int64
        )

    def features(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's word count and hash buckets (unigrams first, then bigrams)."""
        words, bounds = split_words(texts)
        word_ids = (
            pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        )
        in_head = word_ids >= 0
        tail = words.filter(word_ids < 0).dictionary_encode()
        states = np.empty(len(words), np.int64)
        states[in_head] = self.states[word_ids[in_head]]
        states[~in_head] = np.fromiter(map(crc32, _to_list(tail.dictionary)), np.int64)[
            tail.indices
        ]
        word_counts = np.diff(bounds)
        buckets = states % self.space.buckets
        if self.space.longest_run == 2:
            bigram_buckets = self._pair_buckets(
                words, word_ids, states, _find_bigram_starts(bounds)
            )
            bigram_counts = np.maximum(word_counts - 1, 0)
            buckets = np.insert(
                buckets, bounds[1:].repeat(bigram_counts), bigram_buckets
            )
            bounds = bounds + np.concatenate([[0], bigram_counts.cumsum()])
        return word_counts, pa.ListArray.from_arrays(bounds, buckets.astype(np.int32))

    def _pair_buckets(
        self,
        words: pa.Array,
        word_ids: np.ndarray,
        states: np.ndarray,
        bigram_starts: np.ndarray,
    ) -> np.ndarray:
        left = word_ids[bigram_starts]
        right = word_ids[bigram_starts + 1]
        keys = np.where((left >= 0) & (right >= 0), left * len(self.words) + right, -1)
        bigram_ids = pc.index_in(keys, self.pairs).fill_null(-1).to_numpy()
        in_head = bigram_ids >= 0
        tail_starts = bigram_starts[bigram_ids < 0]
        suffixes = (b" " + word for word in _to_list(words.take(tail_starts + 1)))
        tail_hashes = np.fromiter(
            map(crc32, suffixes, states[tail_starts].tolist()), np.int64
        )
        buckets = np.empty(len(bigram_starts), np.int64)
        buckets[in_head] = self.pair_buckets[bigram_ids[in_head]]
        buckets[~in_head] = tail_hashes % self.space.buckets
        return buckets


def build_head_vocabulary(
    docs: DataFrame, space: FeatureSpace, size: int = 2**18
) -> HeadVocabulary:
    """Build a vocabulary of at most `size` frequent features from `docs`.

    Each accounts for more than 1 / (`size` + 1) of all repeated feature occurrences. Features over
    64 bytes are excluded to bound the data that is collected and broadcast.
    """

    def count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _WINDOW_BYTES):
            words, bounds = split_words(batch["text"].combine_chunks())
            yield _count_repeated_features(words)
            if space.longest_run == 2:
                bigram_starts = _find_bigram_starts(bounds)
                separator = pa.scalar(b" ", words.type)
                bigram_words = words.take(bigram_starts), words.take(bigram_starts + 1)
                yield _count_repeated_features(
                    pc.binary_join_element_wise(*bigram_words, separator)
                )

    texts = docs.select("text").filter(isnotnull("text"))
    partial_counts = texts.mapInArrow(
        with_memory_release(count_features), "feature binary, count long"
    )
    with short_lived_work(docs.sparkSession):
        counts = materialize(
            partial_counts.groupBy("feature").agg(F.sum("count").alias("count")), "head"
        )
        total = counts.agg(F.sum("count")).first()[0] or 0
        frequent = counts.filter(col("count") > total // (size + 1)).select("feature")
        return HeadVocabulary(space, frequent.toArrow()["feature"].to_pylist())


def with_features(docs: DataFrame, head_vocabulary: HeadVocabulary) -> DataFrame:
    """Replace the `text` column with `n_words` and a `buckets` array, treating null as empty."""
    # A plain broadcast pickles the class by reference, and executors may not be able to import it.
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(head_vocabulary)
    )

    def hash_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        vocabulary = cloudpickle.loads(vocabulary_broadcast.value)
        for batch in rebatch_by_text_size(batches, _WINDOW_BYTES):
            word_counts, buckets = vocabulary.features(batch["text"].combine_chunks())
            table = batch.append_column("n_words", [word_counts]).append_column(
                "buckets", buckets
            )
            yield from table.drop_columns("text").combine_chunks().to_batches()

    feature_cols = {
        "n_words": lit(None).cast("long"),
        "buckets": lit(None).cast("array<int>"),
    }
    output_schema = docs.withColumns(feature_cols).drop("text").schema
    return docs.fillna({"text": ""}).mapInArrow(
        with_memory_release(hash_batches), output_schema
    )


def split_words(texts: pa.StringArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Tokenize `texts` into a flat array of words and the offsets that delimit each text.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """
    data, bounds = get_bytes_and_offsets(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_word_byte = normalized != 0
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[bounds] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = normalized[is_word_byte]
    offsets = np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.flatnonzero(is_word_start).searchsorted(bounds)


def _find_bigram_starts(bounds: np.ndarray) -> np.ndarray:
    """Return the indices of words that are followed by another word in the same text."""
    return np.delete(np.arange(bounds[-1]), bounds[bounds > 0] - 1)


def _count_repeated_features(features: pa.Array) -> pa.RecordBatch:
    values, counts = pc.value_counts(features).flatten()
    mask = (counts.to_numpy() > 1) & (
        pc.binary_length(values).to_numpy() <= _MAX_HEAD_FEATURE_BYTES
    )
    return pa.record_batch(
        {"feature": values.cast(pa.binary()), "count": counts}
    ).filter(mask)


def _to_list(words: pa.Array) -> list[bytes]:
    return words.to_numpy(zero_copy_only=False).tolist()
