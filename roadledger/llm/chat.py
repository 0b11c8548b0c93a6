"""Encode conversations as token ids with a loss mask, and compute digests to validate the output.

Each conversation is rendered in full and encoded once with token offsets. Both the loss spans and the tokens are
sorted, so a binary search finds the first and last token of each span.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import processors

from roadledger.llm.arrays import lengths_to_offsets, lists, concat_ranges
from roadledger.llm.tasks import iter_chunk_slices, map_batches
from roadledger.llm.token_codecs import Codec, EncodedBatch, create_codec
from roadledger.llm.vocabularies import load_task_tokenizer
from roadledger.operators.joins import Lookup
from roadledger.operators.sequences import with_position

_FORMATTED_SCHEMA = (
    "n_turns long, text string, ids array<int>, loss_mask array<boolean>"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
# Encoding with offsets uses up to 100 bytes per token.
_CHARS_PER_BATCH = 1 << 20
_IDS_PER_BATCH = 1 << 18
_ROWS_PER_BATCH = 1024

_Spans = list[tuple[int, int]]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_mark``, role, ``text_mark``, text, ``end_mark``.

    Each marker is a special token. Roles and texts are escaped by inserting a backslash after every backslash and after
    the first character of every marker or other control string. This leaves no control string intact, and removing the
    inserted backslashes restores the original.
    """

    turn_mark: str = "<|turn|>"
    text_mark: str = "<|text|>"
    end_mark: str = "<|end|>"
    other_controls: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)
    learns_end_mark: bool = False

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control
            for control in self.marks + self.other_controls
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def marks(self) -> tuple[str, ...]:
        return self.turn_mark, self.text_mark, self.end_mark

    @cached_property
    def _escaped(self) -> re.Pattern:
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in self.marks + self.other_controls
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._escaped.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, _Spans]:
        """Return the rendered conversation and its loss spans as code point offsets."""
        segments, spans, length = [], [], 0
        for role, text in turns:
            header = self.turn_mark + self.escape(role) + self.text_mark
            body = self.escape(text)
            start = length + len(header)
            length = length + len(header) + len(body) + len(self.end_mark)
            if role in self.learned_roles:
                spans.append(
                    (start, length if self.learns_end_mark else start + len(body))
                )
            segments += [header, body, self.end_mark]
        return "".join(segments), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse text produced by ``render`` back into ``(role, text)`` turns."""
        turns = (
            turn.removeprefix(self.turn_mark).split(self.text_mark)
            for turn in rendered.split(self.end_mark)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_chats(
    turns_df: DataFrame,
    tokenizer_file: str | Path,
    template: ChatTemplate = ChatTemplate(),
    *,
    row_turns: int = 1024,
) -> DataFrame:
    """Render and tokenise conversations from (``conv_id``, ``turn``, ``role``, ``text``) rows.

    The output columns are ``conv_id``, ``part``, ``n_turns``, ``text``, ``ids``, ``loss_mask`` and ``is_whole``. A
    conversation with at most ``row_turns`` turns produces one row with ``part`` 0. Longer ones are split into parts
    that are processed in parallel. No token crosses a marker, so concatenating the parts gives the unsplit result.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as separate turns. Null
    roles and texts become empty strings, and rows with a null ``conv_id`` form one conversation.
    """
    model = turns_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    message_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    turn_struct = F.struct(
        F.isnull("turn").alias("is_unnumbered"), "turn", *message_cols
    )
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("key"), turn_struct.alias("entry")
    )
    schema = f"conv_id {keyed_df.schema['key'].dataType[0].dataType.simpleString()}, part long, {_FORMATTED_SCHEMA}"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _load_codec(model.value, template)
        for batch in batches:
            metadata, turn_iter = batch.select(
                ["conv_id", "part", "n_turns"]
            ), _iter_turns(batch["turns"].flatten())
            conversations = (
                itertools.islice(turn_iter, n_turns)
                for n_turns in batch["n_turns"].to_numpy()
            )
            for texts, spans in _chunk_rendered_texts(
                map(template.render, conversations)
            ):
                tokens = codec.encode_with_offsets(texts)
                rendered = metadata[: len(texts)].append_column("text", pa.array(texts))
                yield rendered.append_column("ids", tokens.ids).append_column(
                    "loss_mask", _build_loss_masks(tokens, spans)
                )
                metadata = metadata[len(texts) :]

    def format_parts(parts_df: DataFrame, is_whole: bool) -> DataFrame:
        grouped_df = parts_df.groupBy("key.conv_id", "part").agg(
            F.count("*").alias("n_turns"),
            F.sort_array(F.collect_list("entry")).alias("turns"),
        )
        return map_batches(grouped_df, encode_batches, schema).withColumn(
            "is_whole", F.lit(is_whole)
        )

    oversized_keys = Lookup.of(
        keyed_df.groupBy("key").count().where(F.col("count") > row_turns).select("key")
    )
    unsplit_df = format_parts(
        oversized_keys.join_to(keyed_df, ["key"], "left_anti").withColumn(
            "part", F.lit(0).cast("long")
        ),
        True,
    )
    if oversized_keys.table.isEmpty():
        return unsplit_df
    indexed_df = with_position(
        oversized_keys.join_to(keyed_df, ["key"], "left_semi"), ["key", "entry"]
    )
    start_positions = Lookup.of(
        indexed_df.groupBy("key").agg(F.min("position").alias("start"))
    )
    part_index = F.floor((F.col("position") - F.col("start")) / row_turns)
    return unsplit_df.union(
        format_parts(
            start_positions.join_to(indexed_df, ["key"]).withColumn("part", part_index),
            False,
        )
    )


def compute_chat_digests(
    formatted_df: DataFrame,
    tokenizer_file: str | Path,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Compute each conversation's digests from only its token ids and loss mask, for validation against the source.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask, and ``formatted_chars`` counts rendered code
    points. SHA-256 cannot be parallelised, so the parts of a long conversation are streamed in order through one task.
    """
    model = formatted_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = f"conv_id {dict(formatted_df.dtypes)['conv_id']}, {_DIGEST_SCHEMA}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = _decode_parts(batches, _load_codec(model.value, template))
        rows = (
            (conv_id, *_compute_digests(group, template))
            for conv_id, group in itertools.groupby(parts, key=lambda part: part[0])
        )
        while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    tokens_df = formatted_df.select("conv_id", "part", "ids", "loss_mask", "is_whole")
    split_df = (
        tokens_df.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(tokens_df.where("is_whole"), hash_conversations, schema).union(
        map_batches(split_df, hash_conversations, schema)
    )


@lru_cache(maxsize=1)
def _load_codec(model: str, template: ChatTemplate) -> Codec:
    tokenizer = load_task_tokenizer(model)
    tokenizer.add_special_tokens(list(template.marks))
    # Trimming offsets would give whitespace tokens zero-length spans.
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return create_codec(tokenizer)


def _iter_turns(turns: pa.StructArray) -> Iterator[tuple[str, str]]:
    for start in range(0, len(turns), _ROWS_PER_BATCH):
        chunk = turns[start : start + _ROWS_PER_BATCH]
        yield from zip(
            *(
                chunk.field(name).to_numpy(zero_copy_only=False)
                for name in ("role", "text")
            )
        )


def _chunk_rendered_texts(
    rendered: Iterable[tuple[str, _Spans]],
) -> Iterator[tuple[list[str], _Spans]]:
    """Group whole texts into chunks by size, with span offsets relative to each chunk's concatenated text."""
    texts, spans, n_chars = [], [], 0
    for text, text_spans in rendered:
        texts.append(text)
        spans += [(n_chars + start, n_chars + stop) for start, stop in text_spans]
        n_chars += len(text)
        if n_chars >= _CHARS_PER_BATCH:
            yield texts, spans
            texts, spans, n_chars = [], [], 0
    if texts:
        yield texts, spans


def _build_loss_masks(tokens: EncodedBatch, spans: _Spans) -> pa.ListArray:
    """Build a boolean mask for each text, marking the tokens that overlap a loss span."""
    starts, stops = np.array(spans, np.int64).reshape(-1, 2).T
    start_indices = np.searchsorted(tokens.stops, starts, "right")
    stop_indices = np.searchsorted(tokens.starts, stops)
    mask = np.zeros(len(tokens.starts), bool)
    mask[concat_ranges(start_indices, stop_indices - start_indices)] = True
    return lists(mask, tokens.ids.offsets.to_numpy())


def _decode_parts(
    batches: Iterator[pa.RecordBatch], codec: Codec
) -> Iterator[tuple[object, str, str]]:
    """Yield each row's conversation id, its full decoded text and the text selected by its loss mask."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["ids"], _IDS_PER_BATCH)
    ):
        ids = chunk["ids"]
        mask = chunk["loss_mask"].flatten().to_numpy(zero_copy_only=False)
        loss_ids = lists(
            ids.flatten().filter(mask),
            lengths_to_offsets(mask)[
                lengths_to_offsets(ids.value_lengths().to_numpy())
            ],
        )
        yield from zip(
            chunk["conv_id"].to_pylist(), codec.decode(ids), codec.decode(loss_ids)
        )


def _compute_digests(
    parts: Iterable[tuple[object, str, str]], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, rendered, escaped_loss_text in parts:
        turns, loss_text = template.parse(rendered), template.unescape(
            escaped_loss_text
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + len(turns)
        loss_chars = loss_chars + len(loss_text)
        formatted_chars += len(rendered)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
