import random

import pyarrow as pa
import pytest

from roadledger.llm import segments


@pytest.mark.parametrize("slot_bits", [2, 16], ids=["crowded memo", "roomy memo"])
def test_cached_segments_match_uncached_encoding(monkeypatch, slot_bits):
    def encode(texts):
        return [
            [ord(char) for char in text or "" if char not in " _"] for text in texts
        ]

    monkeypatch.setattr(segments, "_SLOT_BITS", slot_bits)
    rng, cache_misses = random.Random(1), []
    encoder = segments.SegmentEncoder(
        lambda data: data[1:] == ord(" "),
        lambda batch: cache_misses.extend(batch) or encode(batch),
    )
    words = ["", "a", "a\0", "\0", "é", "abcdefgh", "abcdefghi"]
    words += ["_" * count + suffix for count in range(20, 25) for suffix in "xy"]
    for _ in range(20):
        texts = [None, "", *(" ".join(rng.choices(words, k=9)) for _ in range(5))]
        assert encoder(pa.array(texts)).to_pylist() == encode(texts)
    assert slot_bits == 2 or cache_misses.count(" abcdefgh") == 1
    assert encoder(pa.array([None], pa.string())).to_pylist() == [[]]
