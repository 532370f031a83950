"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, size

from quotemill.llm.chat_audit import compute_chat_digests
from quotemill.llm.chat_format import (
    ChatTemplate,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from tests.llm.support import get_executed_plan, create_df, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_chat_and_loss_spans_in_one_shuffle(spark):
    rows = [
        (1, 2, "assistant", "é"),
        (1, 0, "user", "a\\"),
        (1, 1, "user", "</s>"),
        (1, 3, "assistant", "<|im_end|>"),
    ]
    chats_df = format_chats(create_df(spark, TURNS_SCHEMA, rows))
    [chat] = chats_df.collect()
    assert chat.formatted == (
        r"<|im_start|>user<|im_sep|>a\\<|im_join|><\/s><|im_end|>"
        r"<|im_start|>assistant<|im_sep|>é<|im_join|><\|im_end|><|im_end|>"
    )
    assert chat.n_messages == 2
    loss_texts = [
        chat.formatted.encode()[start : start + length].decode()
        for start, length in chat.loss_spans
    ]
    assert loss_texts == ["é", r"<\|im_end|>"]
    assert re.findall(
        "Exchange|Python|Arrow", get_executed_plan(compute_chat_digests(chats_df))
    ) == ["Exchange"]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "<s>", "</s>", ("$$", "😀\n"))],
)
def test_random_turns_round_trip(spark, template):
    rng = random.Random(18)
    fragments = [
        *template.markers,
        *template.reserved,
        "\\",
        "<",
        "<|im_",
        "[",
        "$1",
        "\n",
        "a",
        "😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    def random_conversation():
        return [
            (
                rng.choice(["user", "assistant", "assistant", random_text()]),
                random_text(),
            )
            for _ in range(rng.randint(1, 9))
        ]

    conversations = [random_conversation() for _ in range(300)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    formatted = col("formatted")
    output_cols = (
        parse_turns(formatted, template),
        extract_loss_text(formatted, col("loss_spans"), template),
        formatted,
    )
    chats_df = format_chats(
        create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    ).select("conv_id", *output_cols)
    for turns, (_, parsed, loss_text, formatted_text) in zip(
        conversations, sorted(chats_df.collect()), strict=True
    ):
        assert parsed == turns
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
        assert not any(token in formatted_text for token in template.reserved)


def test_null_and_duplicate_turns_sort_deterministically(spark):
    rows = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
        (1, None, None),
        (0, "x", ""),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, [(None, *row) for row in rows]),
        "turns",
        "formatted",
    )
    assert format_chats(turns_df).select(
        "conv_id", parse_turns(col("formatted")), "loss_spans"
    ).collect() == [
        (
            None,
            [
                ("x", ""),
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("user", "last"),
            ],
            [],
        )
    ]
    assert (
        compute_chat_digests(format_chats(create_df(spark, TURNS_SCHEMA, []))).collect()
        == []
    )


def test_formats_long_conversation_with_and_without_splitting(spark):
    texts = [*(f"é{i}" for i in range(29_999)), "long " * 400_000]
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)],
    )
    [digest], loss_text = compute_chat_digests(
        format_chats(turns_df)
    ).collect(), "".join(texts[1::2])
    assert (digest.n_turns, digest.loss_chars) == (30_000, len(loss_text))
    assert digest.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()
    parts_df = format_chats(turns_df, turns_per_part=1000).select("part", "n_messages")
    assert sorted(parts_df.collect()) == [(part, 1000) for part in range(30)]


def test_splitting_limits_part_size_and_preserves_digests_for_any_turn_numbering(spark):
    rng = random.Random(20)
    turn_numbers = {
        1: [5] * 40,
        2: range(0, 10**9, 10**7),
        None: [None, 3] * 11,
        3: range(10),
        4: [0],
    }
    roles = ["user", "assistant", None]
    rows = [
        (conv_id, turn, rng.choice(roles), f"é{rng.randrange(9)}")
        for conv_id in turn_numbers
        for turn in turn_numbers[conv_id]
    ]
    unsplit_df, split_df = (
        format_chats(create_df(spark, TURNS_SCHEMA, rows), turns_per_part=limit)
        for limit in (1000, 10)
    )
    part_sizes = Counter(
        map(
            tuple,
            split_df.select(
                "conv_id", "n_parts", size(parse_turns(col("formatted")))
            ).collect(),
        )
    )
    assert part_sizes == {
        (1, 4, 10): 4,
        (2, 10, 10): 10,
        (None, 3, 10): 2,
        (None, 3, 2): 1,
        (3, 1, 10): 1,
        (4, 1, 1): 1,
    }
    expected, actual = (
        Counter(compute_chat_digests(df).drop("formatted_chars").collect())
        for df in (unsplit_df, split_df)
    )
    assert actual == expected
