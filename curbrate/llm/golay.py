"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. A word one bit away is therefore within distance 4 of that codeword, and no word has more
than six codewords in that radius. Their indices serve as keys that tolerate a single bit flip.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa

# Fingerprints within this Hamming distance differ by at most one bit in one of their halves.
MAX_DISTANCE = 3
KEYS_SCHEMA = "bucket long, is_probe boolean, fingerprint long"

_WORD_BITS, _CHECK_BITS, _TAIL_BITS = 23, 11, 9
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_LIST_RADIUS, _LIST_LENGTH = 4, 6


class GolayDecoder:
    """List decoder that finds the codewords near a word by syndrome lookup."""

    def __init__(self) -> None:
        bits = [1 << position for position in range(_WORD_BITS)]
        error_patterns = np.array(
            [
                sum(subset)
                for weight in range(_LIST_RADIUS + 1)
                for subset in combinations(bits, weight)
            ]
        )
        # A stable sort keeps each syndrome's minimum-weight pattern (the nearest codeword) first.
        error_patterns = error_patterns[
            np.argsort(_syndromes(error_patterns), kind="stable")
        ]
        syndromes = _syndromes(error_patterns)
        self._flips = np.full((2**_CHECK_BITS, _LIST_LENGTH), -1)
        self._flips[
            syndromes,
            np.arange(len(error_patterns)) - syndromes.searchsorted(syndromes),
        ] = error_patterns

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find all codewords within Hamming distance 4 of each word.

        Returns parallel arrays of the word's row, the codeword's index, and whether the codeword
        is a probe (not the nearest one).
        """
        error_patterns = self._flips[_syndromes(words)]
        rows, ranks = np.nonzero(error_patterns >= 0)
        return (
            rows,
            (words[rows] ^ error_patterns[rows, ranks]) >> _CHECK_BITS,
            ranks > 0,
        )

    def keys(self, fingerprints: np.ndarray) -> pa.Table:
        """Generate about 13 `KEYS_SCHEMA` rows per fingerprint.

        Any two fingerprints within `MAX_DISTANCE` share a bucket in which at most one is a probe.
        Each half consists of a Golay segment and a 9-bit tail. If a half's single error is in the
        segment, a codeword index and the tail match. If it is in the tail, the segment matches.
        """
        tables = []
        for half in (0, 1):
            bits = fingerprints >> (32 * half)
            segments = (bits >> _TAIL_BITS) % 2**_WORD_BITS
            tails = bits % 2**_TAIL_BITS
            rows, indices, is_probe = self.nearby(segments)
            tables.append(
                (indices << _TAIL_BITS | tails[rows], is_probe, fingerprints[rows])
            )
            tables.append((segments, np.zeros(len(segments), bool), fingerprints))
        return pa.concat_tables(
            pa.table(
                {
                    "bucket": table_id << _WORD_BITS | key,
                    "is_probe": probe,
                    "fingerprint": fingerprint,
                }
            )
            for table_id, (key, probe, fingerprint) in enumerate(tables)
        )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after polynomial division by the generator."""
    for position in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> position & 1) * (_GENERATOR << position - _CHECK_BITS)
    return words
