"""Tokenisation with segment-level deduplication and caching.

Texts are split at boundaries that no token can span and where neither side affects the other. Most segments are then
previously seen words, so the underlying tokenizer runs on a small fraction of the text and produces the same ids.
"""

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from roadledger.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    lists,
    concat_ranges,
)
from roadledger.llm.words import mix

# Larger chunks have a higher proportion of duplicate segments.
CHUNK_BYTES = 2 << 20

_SEGMENTS_PER_CALL = 1024
# A cache slot holds a segment's bytes and length, followed by its token ids. The whole cache takes 112 MiB.
_SLOT_BITS, _KEY_BYTES, _SLOT_IDS = 21, 24, 8
_KEY_COLUMNS = _KEY_BYTES // 4


class SegmentEncoder:
    """Encodes batches of texts, caching short segments across calls in a fixed-size hash table.

    ``find_boundaries`` takes n bytes and returns a mask saying, for each byte but the first, whether a segment may
    start there. ``encode`` takes a list of segments and returns the token ids of each.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
    ):
        self._cuts = find_boundaries
        self._encode = encode
        self._memo = np.zeros((1 << _SLOT_BITS, _KEY_COLUMNS + _SLOT_IDS), np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text gives an empty list."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts(data)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = unflatten_bytes(data, segment_offsets).dictionary_encode()
        token_ids = self._recall_or_encode(segments.dictionary).take(segments.indices)
        return lists(
            token_ids.values,
            token_ids.offsets.to_numpy()[
                np.searchsorted(segment_offsets, text_offsets)
            ],
        )

    def _recall_or_encode(self, segments: pa.Array) -> pa.ListArray:
        keys, slots, is_short = _keys(segments)
        entries = self._memo[slots]
        is_hit = is_short & (entries[:, :_KEY_COLUMNS] == keys).all(axis=1)
        cached_ids = entries[is_hit, _KEY_COLUMNS:]
        miss_indices = np.flatnonzero(~is_hit)
        new_ids, counts = self._encode_all(segments.take(miss_indices))

        cacheable = is_short[miss_indices] & (counts <= _SLOT_IDS)
        padded_ids = np.full((cacheable.sum(), _SLOT_IDS), -1, np.int32)
        padded_ids[np.arange(_SLOT_IDS) < counts[cacheable, None]] = new_ids[
            concat_ranges(lengths_to_offsets(counts)[:-1][cacheable], counts[cacheable])
        ]
        self._memo[slots[miss_indices[cacheable]]] = np.hstack(
            [keys[miss_indices[cacheable]], padded_ids]
        )

        all_counts = np.concatenate([(cached_ids >= 0).sum(axis=1), counts])
        take_indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached_ids) + np.cumsum(~is_hit))
            - 1
        )
        return lists(
            np.concatenate([cached_ids[cached_ids >= 0], new_ids]),
            lengths_to_offsets(all_counts),
        ).take(take_indices)

    def _encode_all(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the segments and the token count of each."""
        token_ids, counts = array("i"), array("q")
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            batch = segments[start : start + _SEGMENTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            for segment_token_ids in self._encode(
                [segment.decode(errors="replace") for segment in batch]
            ):
                token_ids.extend(segment_token_ids)
                counts.append(len(segment_token_ids))
        return np.array(token_ids, np.int32), np.array(counts, np.int64)


def _keys(segments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's cache key and slot, and whether the segment fits in the key without truncation."""
    data, offsets = flatten_bytes(segments)
    lengths = np.diff(offsets)
    keys = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES
    )[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES) < lengths[:, None]
    keys[:, -1] = np.minimum(lengths, _KEY_BYTES)
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.view(np.uint64).T:
        hashes = mix(hashes ^ column)
    return (
        keys.view(np.int32),
        (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64),
        lengths < _KEY_BYTES,
    )
