import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm.tasks import iter_chunk_slices
from roadledger.llm.words import Words, build_byte_class_table, ngram_hashes

NOT_SPACE = build_byte_class_table(rb"[^ \n]")
TEXTS = st.lists(
    st.none()
    | st.text("ab\x00é \n", max_size=20)
    | st.text("ab", min_size=40, max_size=60),
    max_size=6,
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_tokenization_matches_regex_without_hash_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], NOT_SPACE)
    expected = [re.findall(rb"[^ \n]+", (text or "").encode()) for text in texts]
    tokens = words.spellings(np.arange(words.bounds[-1])).to_pylist()
    assert [
        tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_ngram_hash_depends_on_words_and_order():
    bigram_hashes = ngram_hashes(
        Words.of(pa.array(["a b a b b"]), NOT_SPACE).hashes(), 2
    )
    assert bigram_hashes[0] == bigram_hashes[2]
    assert len({bigram_hashes[0], bigram_hashes[1], bigram_hashes[3]}) == 3


def test_chunks_cover_all_rows_without_splitting_oversized_rows():
    texts = pa.array(["a" * 100, None, "b" * 5000, "", "c" * 100])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 400)] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
