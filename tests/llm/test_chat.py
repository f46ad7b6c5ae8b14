"""Tests for chat window formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import chat
from tests.llm.corpora import EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_windows(spark, rows, *args, **kwargs):
    windows = chat.format_windows(
        spark.createDataFrame(rows, TURNS_SCHEMA), *args, **kwargs
    )
    parsed_df = windows.withColumns(
        {
            "turns": chat.parse_turns(windows.text),
            "loss": chat.extract_loss_texts(windows.text, windows.loss_spans),
        }
    )
    return parsed_df.orderBy("conv_id", "stretch", "window_no").collect()


def test_windows_retain_system_turn_and_mask_repeated_assistant_turns(spark):
    turns = [
        ("system", "S"),
        ("user", "a"),
        ("assistant", "b"),
        ("user", "c"),
        ("assistant", "d"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]

    first, second = collect_windows(
        spark, rows, chat.WindowSettings(max_tokens=21, history_turns=2)
    )

    assert (first.turns, first.n_context, first.loss) == (turns[:4], 0, ["b"])
    assert (second.turns, second.n_context, second.loss) == (
        [turns[0], *turns[2:]],
        3,
        ["d"],
    )
    assert first.text.startswith("<s>[ROLE]system[/ROLE]S</s>[ROLE]user[/ROLE]a</s>")
    assert first.n_tokens == second.n_tokens == 21


@pytest.mark.parametrize("stretch_turns", [256, 7])
def test_windows_introduce_each_turn_once_and_respect_token_budget(
    spark, stretch_turns
):
    rng = random.Random(1)
    roles = ["system", *["user", "assistant"] * 60]
    texts = ("w " * rng.choice([0, 3, 9, 20, 90]) + "é" * n for n in range(len(roles)))
    turns = list(zip(roles, texts))
    settings = chat.WindowSettings(70, 2, 25, stretch_turns=stretch_turns)

    windows = collect_windows(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], settings
    )

    def count_tokens(selected_turns):
        return sum(len(text.split()) + 4 for _, text in selected_turns)

    offset = 0
    for window in windows:
        history, new_turns = (
            window.turns[1 : window.n_context],
            window.turns[window.n_context :],
        )
        assert window.turns[0] == turns[0]
        assert (
            history + new_turns
            == turns[offset - len(history) : offset + len(new_turns)]
        )
        assert len(history) <= 2 and count_tokens(history) <= 25
        assert window.loss == [text for role, text in new_turns if role == "assistant"]
        assert window.n_tokens == 1 + count_tokens(window.turns)
        assert window.over_budget == (window.n_tokens > 70)
        assert not window.over_budget or (len(new_turns) == 1 and not history)
        offset += len(new_turns)
        is_full = window.n_tokens + count_tokens(turns[offset : offset + 1]) > 70
        assert is_full or offset % stretch_turns == 0 or offset == len(turns)
    assert offset == len(turns)
    assert any(
        w.n_context > 1 and (w.window_no == 0 or stretch_turns > 7) for w in windows
    )


def test_history_spans_gaps_in_turn_numbers(spark):
    turns = [
        ("system", "S"),
        ("user", "a"),
        ("assistant", "b"),
        ("user", "c"),
        ("assistant", "d"),
    ]
    turn_numbers = {
        None: [0, 1, 2, 250, 260],
        1: range(10**12, 10**12 + 50_000, 10_000),
    }
    rows = [
        (key, n, *turn)
        for key in turn_numbers
        for n, turn in zip(turn_numbers[key], turns)
    ]
    rows += [(2, 5, "user", "q"), (2, 5, "user", "q"), (2, 900, "assistant", "r")]

    windows = collect_windows(spark, rows)

    assert [(w.conv_id, w.turns, w.loss) for w in windows] == [
        (None, turns[:4], ["b"]),
        (None, [turns[0], *turns[2:]], ["d"]),
        (1, turns[:1], []),
        (1, turns[:2], []),
        (1, turns[:3], ["b"]),
        (1, turns[:4], []),
        (1, [turns[0], *turns[2:]], ["d"]),
        (2, [("user", "q")] * 2, []),
        (2, [("user", "q"), ("user", "q"), ("assistant", "r")], ["r"]),
    ]


def test_control_string_escaping_round_trips(spark):
    rng = random.Random(2)
    parts = [
        *chat.CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "ROLE]",
        "$1",
        "\n",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "<" + "\\" * 200_000 + "s>", "long " * 200_000]
    rows = [(conv_id, 0, text, "question") for conv_id, text in enumerate(texts)]
    rows += [(conv_id, 1, "assistant", text) for conv_id, text in enumerate(texts)]

    windows = collect_windows(spark, rows, chat.WindowSettings(max_tokens=10**7))

    for window, text in zip(windows, (text or "" for text in texts), strict=True):
        assert window.turns == [
            (text, "question"),
            ("assistant", text),
        ] and window.loss == [text]
        assert [window.text.count(token) for token in chat.CONTROL_STRINGS] == [
            1,
            2,
            2,
            2,
            0,
            0,
            0,
        ]


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 3, "user", "b"),
        (None, 3, "user", "a"),
    ]
    rows += [
        (None, 3, "user", "a"),
        (None, -2, None, None),
        (None, 900, "system", "late"),
    ]

    windows = collect_windows(spark, rows)

    new_texts = [
        turn.text for window in windows for turn in window.turns[window.n_context :]
    ]
    assert new_texts == ["", "a", "a", "b", "late", "last"]
    assert windows[-1].turns == [("user", "b"), ("system", "late"), ("user", "last")]


def test_uses_custom_token_counts_and_includes_end_token_in_loss(spark):
    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "a")]
    settings = chat.WindowSettings(max_tokens=150, learn_end=True)

    first, second = collect_windows(spark, rows, settings, tokens=F.lit(100))

    assert (first.n_tokens, first.loss, second.loss) == (105, [], ["a</s>"])


def test_handles_empty_input_and_column_name_collisions(spark):
    extra_cols = dict.fromkeys(["tokens", "stretch", "turns", "is_new"], F.lit("x"))
    conversations = spark.createDataFrame(
        [(1, 0, "user", "q")], TURNS_SCHEMA
    ).withColumns(extra_cols)

    assert chat.format_windows(conversations).count() == 1
    assert chat.format_windows(conversations.limit(0)).count() == 0
