"""Test preference pair formatting on synthetic chat turns."""

from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tillbook.llm.preferences import SIDES, ChatTemplate, format_preferences

END, END_ID = "<|endoftext|>", 50256
SCHEMA = "pair_id long, side string, turn long, role string, text string, part string"
ASK = ("user", "Is it café?")
THANKS = ("user", "Thanks")
YES = ("assistant", "Yes.")
NO = ("assistant", "No.")

# pair_id -> (shared prompt turns, chosen completion, rejected completion)
PAIRS = {
    1: ([("system", "Be brief"), ASK], [YES], [NO]),
    2: ([ASK, YES, ASK], [YES, THANKS, YES], [NO, THANKS, YES]),
    3: ([ASK, YES], [], []),
    4: ([ASK], [YES], []),
    5: ([], [ASK, YES], []),
    6: ([], [("assistant", "Thanks")], [THANKS, NO]),
    7: (
        [("user", f"Say {END}")],
        [("assistant", END)],
        [("assistant", "no " * 50_000)],
    ),
    None: ([*[ASK, YES] * 3, ASK], [YES, *[ASK, YES] * 4], [NO, *[ASK, YES] * 3]),
}


def render_turns(turns):
    return "".join(f"<|{role}|>\n{text}{END}" for role, text in turns)


@pytest.mark.parametrize("turns_per_row", [1024, 4])
def test_pairs_are_split_rendered_and_masked(spark, byte_bpe, turns_per_row):
    rows = [
        (pair_id, side, turn_number, *turn, "theirs")
        for pair_id, (prompt_turns, *completions) in PAIRS.items()
        for side, completion in zip(SIDES, completions)
        for turn_number, turn in enumerate(prompt_turns + completion)
    ]
    turns_df = spark.createDataFrame(rows[::-1] + rows[::3], SCHEMA)
    parts = defaultdict(list)
    for row in format_preferences(
        turns_df, byte_bpe, turns_per_row=turns_per_row
    ).collect():
        parts[row.pair_id].append(row)
    assert parts.keys() == PAIRS.keys()

    tokenizer = Tokenizer.from_file(byte_bpe)
    for pair_id, expected in PAIRS.items():
        sorted_parts = sorted(parts[pair_id], key=lambda row: row.part)
        assert sum(row.shared_turns for row in sorted_parts) == len(expected[0])
        assert any(row.usable for row in sorted_parts) == (pair_id not in (3, 4, 5))
        for name, expected_turns in zip(("prompt", *SIDES), expected):
            ids = [token for row in sorted_parts for token in row[f"{name}_ids"]]
            assert "".join(row[name] for row in sorted_parts) == render_turns(
                expected_turns
            )
            assert tokenizer.decode(ids, skip_special_tokens=False) == render_turns(
                expected_turns
            )
            assert ids.count(END_ID) == len(expected_turns)
            if name in SIDES:
                loss_mask = [
                    flag for row in sorted_parts for flag in row[f"{name}_mask"]
                ]
                target_ids = [
                    token for token, flag in zip(ids, loss_mask, strict=True) if flag
                ]
                assistant_text = "".join(
                    text + END for role, text in expected_turns if role == "assistant"
                )
                assert (
                    tokenizer.decode(target_ids, skip_special_tokens=False)
                    == assistant_text
                )


def test_handles_nulls_and_duplicate_turn_numbers(spark, byte_bpe):
    rows = [
        (1, "chosen", None, "assistant", "last", None),
        (1, "chosen", 0, "user", "b", None),
        (1, "chosen", 0, "user", "a", None),
        (1, "rejected", 0, "user", "a", None),
        (1, "rejected", 1, None, None, None),
        (1, None, 2, "user", "on neither side", None),
    ]
    (row,) = format_preferences(spark.createDataFrame(rows, SCHEMA), byte_bpe).collect()
    assert row.prompt == render_turns([("user", "a")])
    assert row.chosen == render_turns([("user", "b"), ("assistant", "last")])
    assert row.rejected == render_turns([("unknown", "")]) and not row.usable


@pytest.mark.usefixtures("as_if_large")
def test_skewed_pair_is_split_despite_duplicate_turn_numbers(spark, byte_bpe):
    rows = [
        (None, side, 0, "user", f"{n:04d}", None) for side in SIDES for n in range(1000)
    ]
    parts_df = format_preferences(
        spark.createDataFrame(rows, SCHEMA), byte_bpe, turns_per_row=100
    )
    prompts = [
        row.prompt for row in sorted(parts_df.collect(), key=lambda row: row.part)
    ]
    assert len(prompts) == 10
    assert "".join(prompts) == render_turns(("user", f"{n:04d}") for n in range(1000))


def test_handles_empty_input_and_rejects_unknown_end_of_turn_token(spark, byte_bpe):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert not format_preferences(empty_df, byte_bpe).collect()
    with pytest.raises(ValueError, match="no token"):
        format_preferences(empty_df, byte_bpe, ChatTemplate(end_of_turn="<|stop|>"))
