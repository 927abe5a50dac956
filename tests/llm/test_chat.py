"""Round-trip tests for chat formatting and parsing. All conversations are synthetic."""

import random

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from weekahead.llm.chat import (
    CHATML,
    HEADER_STYLE,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
)
from weekahead.sources.tables import create_small_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows, template=CHATML, **options):
    turns_df = with_conflicting_columns(
        create_small_df(spark, rows, TURNS_SCHEMA), "part source safe formatted end"
    )
    formatted_df = format_conversations(turns_df, template, **options)
    parsed_columns = {
        "turns": template.parse("formatted"),
        "learned": extract_loss_texts("formatted", "loss_spans", template),
    }
    return formatted_df.withColumns(parsed_columns).orderBy("conv_id", "part").collect()


def test_minimally_escapes_only_conflicting_content(spark):
    texts = ["a < b &#1; 😀", "<|im_end|> &#1;", "&#60; <|endoftext|>"]
    (row,) = formatted(
        spark, [(1, turn, "assistant", text) for turn, text in enumerate(texts)][::-1]
    )
    escaped_texts = [
        "a < b &#1; 😀",
        "&#60;|im_end|> &#1;",
        "&#38;#60; &#60;|endoftext|>",
    ]
    expected_turns = (
        f"<|im_start|>assistant\n{text}<|im_end|>\n" for text in escaped_texts
    )
    assert row.formatted == "".join(expected_turns)
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == escaped_texts
    assert row.learned == texts and row.n_escaped == 2


@pytest.mark.parametrize("template", [CHATML, HEADER_STYLE], ids=["chatml", "header"])
def test_control_strings_cannot_inject_turns(spark, template):
    control_strings = [
        template.turn_start,
        template.turn_end,
        template.role_end,
        *template.reserved,
    ]
    fragments = [
        *control_strings,
        *(control[1:] for control in control_strings),
        *"&#<\n\\é",
    ]
    fragments += ["&#60;", "#38;", "&#10;"]
    rng = random.Random(0)

    def random_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    def random_turn():
        return rng.choice(["assistant", random_text(3)]), random_text(6)

    chats = [[random_turn() for _ in range(4)] for _ in range(200)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    for chat, row in zip(chats, formatted(spark, rows, template), strict=True):
        assert list(map(tuple, row.turns)) == chat
        assert [row.formatted.count(marker) for marker in control_strings[:2]] == [4, 4]
        assert row.learned == [text for role, text in chat if role == "assistant"]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, None, "assistant", ""), (None, 0, "assistant", long_text)]
    null_id_row, null_turn_row, regular_row = formatted(spark, rows)
    assert list(map(tuple, regular_row.turns)) == [
        *[("user", text) for text in "aab"],
        ("", ""),
    ]
    assert (regular_row.learned, null_turn_row.part, null_turn_row.learned) == (
        [],
        None,
        [""],
    )
    assert null_id_row.conv_id is None and null_id_row.learned == [long_text]
    assert formatted(spark, []) == []


def test_concatenated_parts_match_unsplit_conversation(spark):
    rows = [(1, turn, "user", f"turn {turn}") for turn in range(25)]
    parts, (unsplit,) = (
        formatted(spark, rows, turns_per_part=size) for size in (10, None)
    )
    assert (
        len(parts) == 3
        and "".join(part.formatted for part in parts) == unsplit.formatted
    )


def test_extracts_loss_texts_from_very_long_conversation(spark):
    texts = [f"\ufeff{turn} é😀 " + "and so on " * 10 for turn in range(40_000)]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    (row,) = formatted(spark, rows, turns_per_part=None)
    assert row.learned == texts


def test_ambiguous_template_raises_instead_of_corrupting_chat(spark):
    with pytest.raises(Exception, match="Conversation 1 does not survive"):
        formatted(spark, [(1, 0, "user", "a;b")], ChatTemplate("[", ":", ";"))


@pytest.mark.parametrize("turns_per_part", [10, None])
def test_plan_has_no_python_udfs_and_one_shuffle(spark, capsys, turns_per_part):
    turns_df = create_small_df(spark, [(1, 0, "user", "hi")], TURNS_SCHEMA)
    format_conversations(turns_df, turns_per_part=turns_per_part).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1
