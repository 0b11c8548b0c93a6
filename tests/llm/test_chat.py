import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadledger.llm.chat import ChatTemplate, compute_chat_digests, format_chats
from roadledger.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = TEMPLATE.marks + TEMPLATE.other_controls
# Synthetic messages that attempt to inject the template's control tokens.
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\<|>[/s \n"]), max_size=8
).map("".join)


@pytest.fixture(scope="module")
def tokenizer(byte_bpe):
    chat_tokenizer = Tokenizer.from_file(str(byte_bpe))
    chat_tokenizer.add_special_tokens(list(TEMPLATE.marks))
    return chat_tokenizer


def turns(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=4))
@settings(database=None, deadline=None)
def test_render_escapes_control_tokens_and_round_trips(messages):
    assert TEMPLATE.parse(TEMPLATE.render(messages)[0]) == messages
    assert not any(
        token in TEMPLATE.escape(text)
        for _, text in messages
        for token in CONTROL_TOKENS
    )


@pytest.mark.parametrize("learns_end_mark", [False, True])
def test_loss_mask_covers_exactly_the_assistant_tokens(
    spark, byte_bpe, tokenizer, learns_end_mark
):
    # One synthetic conversation with every edge case text under both roles.
    messages = [
        (role, text) for text in EDGE_CASE_TEXTS for role in ("user", "assistant")
    ]
    turns_df = with_clashing_columns(
        turns(spark, [(1, index, *turn) for index, turn in enumerate(messages)])
    )
    [row] = format_chats(
        turns_df, byte_bpe, ChatTemplate(learns_end_mark=learns_end_mark)
    ).collect()

    ids, mask = [], []
    for role, text in messages:
        is_assistant = role == "assistant"
        segments = [f"<|turn|>{role}<|text|>", TEMPLATE.escape(text or ""), "<|end|>"]
        for segment, in_loss in zip(
            segments, [False, is_assistant, is_assistant and learns_end_mark]
        ):
            ids += tokenizer.encode(segment).ids
            mask += [in_loss] * (len(ids) - len(mask))
    assert (row.part, row.n_turns, row.ids, row.loss_mask) == (
        0,
        len(messages),
        ids,
        mask,
    )
    assert tokenizer.decode(row.ids, skip_special_tokens=False) == row.text
    assert tokenizer.token_to_id("<|endoftext|>") not in row.ids


def test_chunked_conversation_matches_unchunked_output(spark, byte_bpe, either_size):
    # Synthetic turns with duplicate turn numbers.
    rows = [
        (conv_id, n // 2, ("user", "assistant")[n % 2], f"say \\ {n}")
        for conv_id in (None, 7)
        for n in range(95)
    ]
    turns_df = turns(spark, [*rows, (8, 0, "assistant", "short")])
    unchunked_df = format_chats(turns_df, byte_bpe)
    chunked_df = format_chats(turns_df, byte_bpe, row_turns=10)
    parts = sorted(chunked_df.where("conv_id = 7").collect())
    assert [(part.part, part.n_turns) for part in parts] == [
        *((n, 10) for n in range(9)),
        (9, 5),
    ]
    [expected] = unchunked_df.where("conv_id = 7").collect()
    for column in ("ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == expected[column]
    assert set(compute_chat_digests(chunked_df, byte_bpe).collect()) == set(
        compute_chat_digests(unchunked_df, byte_bpe).collect()
    )
