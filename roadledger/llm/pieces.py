"""SentencePiece encoding and decoding of a DataFrame column, without a shuffle.

The model file is broadcast and compiled once per Python worker. See ``piece_transducer`` for the algorithm.
"""

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from roadledger.llm.arrays import make_struct_array
from roadledger.llm.frames import columns, pack, unpack
from roadledger.llm.piece_model import PieceModel
from roadledger.llm.piece_transducer import PieceTransducer
from roadledger.llm.segments import CHUNK_BYTES
from roadledger.llm.tasks import make_arrow_udf


def encode_pieces(
    docs: DataFrame, model_file: str | Path, *, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the piece ids of each text, and ``round_trips``, whether decoding them reproduces the text.

    The ids match those of the SentencePiece library, without BOS or EOS ids. The round trip fails only when
    normalisation is lossy, for example when it conflates a space with a literal space marker. A null text is treated as
    empty and has no ids. Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    model = _broadcast_model(docs.sparkSession, model_file)

    def encode(texts: pa.Array) -> pa.Array:
        transducer = _compile_transducer(model.value)
        ids = transducer.encode(texts)
        return make_struct_array(
            ids=ids, round_trips=pc.equal(transducer.decode(ids), texts.fill_null(""))
        )

    encode_udf = make_arrow_udf(
        docs.sparkSession, encode, "ids array<int>, round_trips boolean", CHUNK_BYTES
    )
    return unpack(
        pack(docs, encoded=encode_udf(text_col)),
        columns("ids", "round_trips", within="encoded"),
    )


def decode_pieces(
    df: DataFrame, model_file: str | Path, *, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``text`` column decoded from the piece ids in ``ids_col``.

    A null or empty list decodes to an empty string. Control ids produce no output, null and unknown ids decode to the
    unknown piece's text, and each fallback byte that is not part of valid UTF-8 becomes a replacement character.
    """
    model = _broadcast_model(df.sparkSession, model_file)
    decode_udf = make_arrow_udf(
        df.sparkSession,
        lambda ids: _compile_transducer(model.value).decode(ids),
        "string",
    )
    return df.withColumn("text", decode_udf(ids_col))


def _broadcast_model(spark: SparkSession, model_file: str | Path) -> Broadcast:
    content = Path(model_file).read_bytes()
    PieceModel.parse(
        content
    )  # Fail fast on the driver, rather than in every task, if the model is unsupported.
    return spark.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _compile_transducer(content: bytes) -> PieceTransducer:
    return PieceTransducer(PieceModel.parse(content))
