"""Test prompts, completions and loss masks for hand-written preference pairs. All chat turns are synthetic."""

import itertools

import pytest

from callfirst.llm.preferences import format_preferences
from callfirst.plans.frames import create_local_dataframe
from tests.llm.corpus import plain_tokenizer, generate_text, with_conflicting_columns
from tests.support import group_rows_by

END = "<|endoftext|>"
PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2 + 2?"),
]


def table(spark, rows):
    turns_df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(
        turns_df, ["side", "pair", "entry", "segment", "chosen", "status", "count"]
    )


def make_turn_rows(conv_id, turns, first=0):
    return [(conv_id, n, *turn) for n, turn in enumerate(turns, first)][::-1]


def collect_preference_examples(spark, chosen, rejected, **options):
    return format_preferences(
        table(spark, chosen), table(spark, rejected), **options
    ).collect()


def decode_tokens(ids):
    return plain_tokenizer().decode(list(ids), skip_special_tokens=False)


def test_common_prefix_becomes_prompt_and_loss_covers_only_assistant_tokens(spark):
    chosen = make_turn_rows(
        1,
        [
            *PROMPT_TURNS,
            ("assistant", "4"),
            ("user", "Thanks"),
            ("assistant", "Any time"),
        ],
    )
    rejected = make_turn_rows(
        1, [*PROMPT_TURNS, ("assistant", "4 or 5"), ("user", "Thanks")], first=10
    )
    [row] = collect_preference_examples(spark, chosen, rejected)
    assert (row.conv_id, row.segment, row.status, row.prompt_turns) == (1, 0, "ok", 4)
    assert (
        row.prompt
        == f"<|system|>\nBe brief.{END}<|user|>\nHi{END}<|assistant|>\nHello{END}<|user|>\n2 + 2?{END}"
    )
    assert row.rejected == f"<|assistant|>\n4 or 5{END}<|user|>\nThanks{END}"
    assert all(
        decode_tokens(row[f"{part}_ids"]) == row[part]
        for part in ("prompt", "chosen", "rejected")
    )
    assert (
        decode_tokens(itertools.compress(row.chosen_ids, row.chosen_mask))
        == f"4{END}Any time{END}"
    )
    assert (
        decode_tokens(itertools.compress(row.rejected_ids, row.rejected_mask))
        == f"4 or 5{END}"
    )


def test_edge_case_pairs(spark):
    long_answer = generate_text(0, 50_000)
    question = ("user", "?")
    chosen = [
        *make_turn_rows(1, PROMPT_TURNS),
        *make_turn_rows(2, PROMPT_TURNS),
        *make_turn_rows(3, PROMPT_TURNS),
        *make_turn_rows(None, [(None, None), ("assistant", long_answer)]),
        *[
            (5, 0, *question),
            (5, 0, *question),
            (5, None, "assistant", END),
            (5, 0, "system", "!"),
        ],
    ]
    rejected = [
        *make_turn_rows(1, PROMPT_TURNS),
        *make_turn_rows(2, PROMPT_TURNS[:2]),
        *make_turn_rows(None, [("unknown", ""), ("assistant", None)]),
        *make_turn_rows(5, [("system", "!"), question, question, ("assistant", "no")]),
    ]
    rows = {
        row.conv_id: row for row in collect_preference_examples(spark, chosen, rejected)
    }
    assert {
        conv_id: (row.status, row.prompt_turns) for conv_id, row in rows.items()
    } == {
        1: ("identical", 4),
        2: ("no_answer", 2),
        3: ("no_answer", 0),
        None: ("ok", 1),
        5: ("ok", 3),
    }
    assert decode_tokens(rows[None].chosen_ids) == f"<|assistant|>\n{long_answer}{END}"
    assert rows[5].chosen_ids.count(50256) == 1
    assert (rows[3].rejected, rows[3].rejected_ids, rows[3].rejected_mask) == (
        "",
        [],
        [],
    )


@pytest.mark.usefixtures("large_data_plans")
def test_long_conversation_segments_combine_into_unsplit_example(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(20)]
    chosen = [
        row for conv_id in range(4) for row in make_turn_rows(conv_id, turns)
    ] + make_turn_rows(4, PROMPT_TURNS[:3])
    variants = [
        turns,
        [*turns[:9], ("assistant", "other"), *turns[10:]],
        turns[:8],
        turns[1:],
        PROMPT_TURNS[:1],
    ]
    rejected = [
        row
        for conv_id, variant in enumerate(variants)
        for row in make_turn_rows(conv_id, variant)
    ]
    segments_by_conv = group_rows_by(
        collect_preference_examples(spark, chosen, rejected, turns_per_row=4), "conv_id"
    )
    for unsplit in collect_preference_examples(spark, chosen, rejected):
        first, *rest = sorted(segments_by_conv[unsplit.conv_id])
        assert len(rest) == (0 if unsplit.conv_id == 4 else 4)
        assert {segment.status for segment in (first, *rest)} == {unsplit.status}
        for column in unsplit.__fields__[3:]:
            assert [
                *itertools.accumulate(segment[column] for segment in (first, *rest))
            ][-1] == unsplit[column], column


def test_empty_input(spark):
    assert collect_preference_examples(spark, [], []) == []
