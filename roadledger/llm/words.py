"""Vectorized word splitting, word hashing and n-gram hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from roadledger.llm.arrays import unflatten_bytes, flatten_bytes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 48


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of the first pattern that matches it, or 0 if none does."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.fullmatch(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. A word is a maximal run of UTF-8 bytes with the same nonzero byte class.

    ``edges`` holds the boundary offsets of all runs in ``data``, ``runs`` the indices of the runs that are words, and
    ``bounds`` the word offsets of each text.
    """

    data: np.ndarray
    edges: np.ndarray
    runs: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes) -> "Words":
        data, text_offsets = flatten_bytes(texts)
        byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        edges = np.flatnonzero(is_boundary)
        run_classes = byte_classes[edges[:-1]]
        runs = np.flatnonzero(run_classes != 0)
        return cls(
            data,
            edges,
            runs,
            run_classes[runs],
            np.searchsorted(runs, np.searchsorted(edges, text_offsets)),
        )

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return unflatten_bytes(self.data, self.edges).take(self.runs[indices])

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, vectorized across words in eight-byte chunks."""
        starts = self.edges[self.runs]
        lengths = self.edges[self.runs + 1] - starts
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        hashes = mix(
            lengths.astype(np.uint64) * _HASH_MULTIPLIER
            ^ chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix(
                hashes[pending]
                ^ chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : starts[index] + lengths[index]]
            )
        return hashes


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position. The caller must drop n-grams that run past the end of a text."""
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        combined *= _HASH_MULTIPLIER
        combined[:-offset] += hashes[offset:]
    return combined


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
