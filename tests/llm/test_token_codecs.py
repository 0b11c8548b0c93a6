from functools import cache

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from roadledger.llm.token_codecs import ByteLevelCodec, Codec, create_codec

PARTS = [
    *"aZ9'.<|> \t\r\n\x00\x85\xa0\xadéà\u2003\u3000語🙂",
    "'s",
    " the",
    "<|endoftext|>",
    "<|märk|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=20).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module", params=[Codec, ByteLevelCodec])
def codec(request, byte_bpe):
    return request.param(with_mark(byte_bpe))


# Not a fixture, because Hypothesis would build a repr of the entire vocabulary for every example.
@cache
def with_mark(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.add_special_tokens(["<|märk|>"])
    return tokenizer


@given(TEXTS)
@example([""])
@settings(database=None, deadline=None, max_examples=300)
def test_ids_and_offsets_match_tokenizer(codec, byte_bpe, texts):
    ids, offsets, base_offset = [], [], 0
    for text in texts:
        encoding = with_mark(byte_bpe).encode(text, add_special_tokens=False)
        ids.append(encoding.ids)
        offsets += [
            (base_offset + start, base_offset + stop)
            for start, stop in encoding.offsets
        ]
        base_offset += len(text)
    encoded = codec.encode_with_offsets(texts)
    assert encoded.ids.to_pylist() == codec.encode(pa.array(texts)).to_pylist() == ids
    assert list(zip(encoded.starts, encoded.stops)) == offsets


@given(
    st.lists(
        st.lists(st.integers(0, 255) | st.integers(0, 50_256), max_size=8),
        min_size=2,
        max_size=4,
    )
)
@settings(database=None, deadline=None)
def test_decoding_arbitrary_ids_matches_tokenizer(codec, byte_bpe, ids):
    sliced_ids = pa.array(ids, pa.list_(pa.int32()))[1:]
    assert codec.decode(sliced_ids) == with_mark(byte_bpe).decode_batch(
        ids[1:], skip_special_tokens=False
    )


@pytest.mark.parametrize(
    ("step", "replacement"),
    [
        ("normalizer", normalizers.NFKC()),
        ("pre_tokenizer", pre_tokenizers.ByteLevel(add_prefix_space=True)),
    ],
)
def test_disables_fast_path_when_tokenizer_modifies_text(byte_bpe, step, replacement):
    tokenizer = Tokenizer.from_file(str(byte_bpe))
    assert type(create_codec(tokenizer)) is ByteLevelCodec
    setattr(tokenizer, step, replacement)
    assert type(create_codec(tokenizer)) is Codec
