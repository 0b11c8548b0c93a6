import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from roadledger.llm import jobs
from roadledger.llm.piece_model import PieceType, PieceModel
from roadledger.llm.piece_transducer import PieceTransducer
from roadledger.llm.pieces import decode_pieces, encode_pieces
from roadledger.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    random_prose,
    read_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=str(piece_model))


def build_model_file(
    scores: dict[str, float],
    merges_pairs: bool,
    squeezes: bool = False,
    fallback: bool = True,
) -> bytes:
    """Serialise a small synthetic SentencePiece model by encoding its protobuf fields manually."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        *((f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256)),
    ]
    entries += [(text, score, PieceType.NORMAL) for text, score in scores.items()]
    pieces = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in entries
    )
    trainer_spec = bytes([0x18, 1 + merges_pairs, 0x98, 0x02, fallback])
    normaliser_spec = bytes([0x20, squeezes])
    return (
        b"".join(encode_field(1, piece) for piece in pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normaliser_spec)
    )


def test_job_token_ids_match_sentencepiece(spark, sample_dir, library):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    rows = jobs.sentence_pieces(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) for row in rows
    )


def test_edge_case_encoding_and_decoding_match_sentencepiece(
    spark, piece_model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a literal ▁ mark",
        random_prose(random.Random(1), 50_000),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    )
    encoded_df = encode_pieces(docs_df, piece_model)
    assert_passed_through(encoded_df)
    rows = decode_pieces(
        encoded_df.withColumnRenamed("text", "given"), piece_model
    ).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row.ids == library.encode(row.given or "")
        assert row.text == library.decode(row.ids)
        assert row.round_trips == ("▁" not in (row.given or ""))


def test_decodes_arbitrary_token_ids(spark, piece_model, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([0, 1, 2, 35, 198, 172, 229, 259, 261, 28705], k=rng.randint(0, 6))
        for _ in range(500)
    ]
    ids_df = create_small_df(
        spark,
        enumerate([*id_lists, None, [None], [-1], [10**6]]),
        "n int, ids array<int>",
    )
    texts = [row.text for row in sorted(decode_pieces(ids_df, piece_model).collect())]
    assert texts == [*map(library.decode, id_lists), "", " ⁇ ", " ⁇ ", " ⁇ "]


def test_shortest_path_matches_bpe_for_concatenated_pieces(piece_model, library):
    rng = random.Random(3)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    texts = [
        "".join(rng.choices(rng.choice([pieces, pieces[:400]]), k=6))
        for _ in range(5000)
    ]
    texts += [char * count + "a" for char in " -=*.a" for count in range(70)]
    transducer = PieceTransducer(PieceModel.parse(piece_model.read_bytes()))
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert [
        transducer.shortest_path(f" {text}") for text in texts[:300]
    ] == library.encode(texts[:300])


@pytest.mark.parametrize("merges_pairs", [True, False], ids=["bpe", "unigram"])
@pytest.mark.parametrize("seed", range(8))
def test_encoding_with_random_vocabularies_matches_sentencepiece(seed, merges_pairs):
    rng = random.Random(seed)
    pieces = sorted(
        {
            *"ab▁",
            *("".join(rng.choices("aab▁", k=rng.randint(2, 5))) for _ in range(60)),
        }
    )
    scores = {
        piece: -float(rng.randint(1, 9)) if merges_pairs else -rng.uniform(1, 9)
        for piece in pieces
    }
    model_bytes = build_model_file(scores, merges_pairs, squeezes=seed % 2 == 1)
    texts = ["".join(rng.choices("aaabb é", k=rng.randint(0, 14))) for _ in range(500)]
    processor = SentencePieceProcessor(model_proto=model_bytes)
    actual = (
        PieceTransducer(PieceModel.parse(model_bytes))
        .encode(pa.array(texts))
        .to_pylist()
    )
    # Ignore order for unigram models, where permutations of the same pieces have the same score.
    normalise = list if merges_pairs else sorted
    assert list(map(normalise, actual)) == list(map(normalise, processor.encode(texts)))


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(
            build_model_file({"a": -1.0}, merges_pairs=True, fallback=False)
        )
