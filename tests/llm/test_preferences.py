"""Test preference formatting against a reference implementation. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest

from dialtally.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preferences,
    format_sided_turns,
)
from tests.llm.helpers import create_df
from tests.support import group_by_key, get_physical_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<", ">", "$", "|")


def extract_trainable_spans(row, side):
    return [row[side][span.begin : span.end] for span in row[f"{side}_mask"]]


def test_formats_single_preference_pair(spark):
    prompt = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *prompt,
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "Ta"),
        (1, 5, "assistant", "Bye"),
    ]
    rejected = [*prompt, (1, 3, "assistant", "5"), (1, 4, "user", "Ta")]
    result_df = format_preferences(
        create_df(spark, chosen, TURNS_SCHEMA), create_df(spark, rejected, TURNS_SCHEMA)
    )
    (row,) = result_df.collect()
    assert row.prompt == (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nTa<|im_end|>\n"
    )
    assert (row.prompt_turns, row.chosen_turns, row.rejected_turns) == (3, 3, 2)
    assert (
        extract_trainable_spans(row, "chosen"),
        extract_trainable_spans(row, "rejected"),
    ) == (["4 😀<|im_end|>", "Bye<|im_end|>"], ["5<|im_end|>"])
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_concatenated_parts_match_reference(spark, turns_per_part):
    rng, pairs = random.Random(0), []
    for _ in range(80):
        original = [
            (rng.choice(["user", "assistant"]), rng.choice("abc"))
            for _ in range(rng.randrange(1, 12))
        ]
        edited = [
            (role, "z" if rng.random() < 0.15 else text) for role, text in original
        ]
        pairs.append(rng.sample([original, edited[: rng.randrange(16)]], 2))
    input_dfs = [
        create_df(
            spark,
            [
                (conv_id, i, *turn)
                for conv_id, turns in enumerate(side)
                for i, turn in enumerate(turns)
            ],
            TURNS_SCHEMA,
        )
        for side in zip(*pairs)
    ]
    result = (
        format_preferences(*input_dfs, MINIMAL_TEMPLATE, turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    )
    parts = group_by_key(result, lambda row: row.conv_id)

    def render_turns(turns):
        return "".join(f"<{role}>{text}$|" for role, text in turns)

    for conv_id, pair in enumerate(pairs):
        prefix_length = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert "".join(row.prompt for row in parts[conv_id]) == render_turns(
            pair[0][:prefix_length]
        )
        for side, turns in zip(SIDES, pair):
            assert "".join(row[side] for row in parts[conv_id]) == render_turns(
                turns[prefix_length:]
            )
            expected_spans = [
                f"{text}$"
                for role, text in turns[prefix_length:]
                if role == "assistant"
            ]
            assert [
                text
                for row in parts[conv_id]
                for text in extract_trainable_spans(row, side)
            ] == expected_spans


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    chosen = [
        (1, 0, None, None),
        (1, None, "system", "s"),
        (1, 1, "user", "b"),
        *[(1, 1, "user", "a")] * 2,
    ]
    chosen += [(None, 0, "user", "lost"), (2, 0, "assistant", long_text)]
    rejected = [
        *chosen[:4],
        (2, 0, "assistant", long_text + "y"),
        (3, 0, "assistant", ""),
    ]
    schema = f"{TURNS_SCHEMA}, side int, part int"
    input_dfs = [
        create_df(spark, [(*row, 0, 0) for row in side], schema)
        for side in (chosen, rejected)
    ]
    assert collect_sorted_rows(
        format_preferences(*input_dfs, MINIMAL_TEMPLATE),
        "conv_id",
        "prompt",
        "chosen",
        "rejected",
    ) == [
        (1, "<system>s$|<unknown>$|<user>a$|<user>b$|", "", ""),
        (2, "", f"<assistant>{long_text}$|", f"<assistant>{long_text}y$|"),
        (3, "", "", "<assistant>$|"),
    ]


def test_formats_chosen_and_rejected_from_single_dataframe(spark):
    turns = [(1, 0, "user", "q", side) for side in SIDES]
    turns += [(1, 1, "assistant", str(side), side) for side in (*SIDES, "draft", None)]
    turns += [(2, 0, "user", "unrated", None)]
    result_df = format_sided_turns(
        create_df(spark, turns, f"{TURNS_SCHEMA}, side string"), MINIMAL_TEMPLATE
    )
    assert collect_sorted_rows(result_df, "conv_id", "prompt", *SIDES) == [
        (1, "<user>q$|", "<assistant>chosen$|", "<assistant>rejected$|")
    ]


def test_handles_empty_input(spark):
    assert (
        format_preferences(
            create_df(spark, [], TURNS_SCHEMA), create_df(spark, [], TURNS_SCHEMA)
        ).collect()
        == []
    )
