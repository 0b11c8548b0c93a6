"""Batch encoding and decoding with a pretrained tokenizer, with the same results as processing each text separately.

Plain byte-level tokenizers allow two optimisations. Whitespace ends every word, so only distinct segments need to be
encoded. Every token also maps to a fixed byte sequence, so offsets and decoding reduce to vocabulary lookups.
"""

import itertools
import json
import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roadledger.llm.arrays import lengths_to_offsets, flatten_bytes, lists
from roadledger.llm.segments import SegmentEncoder
from roadledger.llm.words import build_byte_class_table

# _BLANK is a space, tab, CR or LF. _SOLID is a byte that cannot end a Unicode whitespace character in UTF-8.
_BLANK, _SOLID = 1, 2
_SPACING_BYTE_CLASSES = build_byte_class_table(
    rb"[ \t\r\n]", rb"[^\x00-\x20\x80-\x8E\x9F\xA0\xA8\xA9\xAF]"
)
# A character whose second-to-last UTF-8 byte is in this range is never whitespace.
_LETTER_LEAD_BYTES = range(0xC3, 0xE0)

# A byte-level vocabulary maps visible Latin-1 bytes to themselves, and all other bytes to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_CHAR_TO_BYTE = {
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    ): byte
    for byte in range(256)
}


class EncodedBatch(NamedTuple):
    """The token ids of each text, and each token's span as code point offsets into the concatenated texts."""

    ids: pa.ListArray
    starts: np.ndarray
    stops: np.ndarray


class Codec:
    """Generic codec that delegates to any tokenizer. Special tokens are neither added nor skipped."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text gives an empty list."""
        return self._segments(texts)

    def encode_with_offsets(self, texts: list[str]) -> EncodedBatch:
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        counts = [len(encoding) for encoding in encodings]
        token_ids = np.fromiter(
            (token_id for encoding in encodings for token_id in encoding.ids), np.int32
        )
        offsets = np.fromiter(
            (span for encoding in encodings for span in encoding.offsets), (np.int64, 2)
        )
        text_starts = np.repeat(
            lengths_to_offsets([len(text) for text in texts])[:-1], counts
        )
        return EncodedBatch(
            lists(token_ids, lengths_to_offsets(counts)),
            offsets[:, 0] + text_starts,
            offsets[:, 1] + text_starts,
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        return self._tokenizer.decode_batch(
            token_ids.to_pylist(), skip_special_tokens=False
        )

    @cached_property
    def _segments(self) -> SegmentEncoder:
        return SegmentEncoder(self._cuts, self._ids)

    def _ids(self, segments: list[str]) -> Iterator[list[int]]:
        return (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return np.zeros_like(data[1:], bool)


class ByteLevelCodec(Codec):
    """Optimised codec for tokenizers whose tokens reproduce the text byte for byte and never cross word boundaries."""

    def encode_with_offsets(self, texts: list[str]) -> EncodedBatch:
        token_ids = self.encode(pa.array(texts, pa.large_string()))
        char_start_counts, span_lengths = self._code_points[
            :, token_ids.flatten().to_numpy()
        ]
        stops = np.cumsum(char_start_counts)
        return EncodedBatch(token_ids, stops - span_lengths, stops)

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        data, token_offsets = flatten_bytes(self._spellings.take(token_ids.flatten()))
        text_offsets = token_offsets[
            lengths_to_offsets(token_ids.value_lengths().to_numpy())
        ].tolist()
        return [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in itertools.pairwise(text_offsets)
        ]

    @cached_property
    def _spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        bytes_by_id = {
            token_id: (
                token.encode()
                if token_id in added_tokens
                else bytes(_CHAR_TO_BYTE[char] for char in token)
            )
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.large_binary(),
        )

    @cached_property
    def _code_points(self) -> np.ndarray:
        """Counts of code points that start in each token, and that it overlaps (one more if it starts mid-character)."""
        data, token_offsets = flatten_bytes(self._spellings)
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        char_start_counts = np.diff(lengths_to_offsets(~is_continuation)[token_offsets])
        return np.stack(
            [char_start_counts, char_start_counts + is_continuation[token_offsets[:-1]]]
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of segment boundaries: each space, tab, CR or LF after a known non-whitespace character."""
        byte_classes = np.frombuffer(
            data.tobytes().translate(_SPACING_BYTE_CLASSES), np.uint8
        )
        is_non_whitespace = byte_classes[:-1] == _SOLID
        is_non_whitespace[1:] |= (data[:-2] >= _LETTER_LEAD_BYTES.start) & (
            data[:-2] < _LETTER_LEAD_BYTES.stop
        )
        return is_non_whitespace & (byte_classes[1:] == _BLANK)


def create_codec(tokenizer: Tokenizer) -> Codec:
    return (
        ByteLevelCodec
        if _is_plain_byte_level(json.loads(tokenizer.to_str()))
        else Codec
    )(tokenizer)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        and set(
            "".join(
                model["vocab"].keys() - {token["content"] for token in added_tokens}
            )
        )
        <= _CHAR_TO_BYTE.keys()
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
    )
