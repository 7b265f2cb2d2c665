"""Test chat example rendering against a pure-Python reference. All conversations are synthetic."""

from __future__ import annotations

import re
from itertools import groupby
from random import Random

import pytest

from feedmill.llm.perspectives import ChatTemplate, rotate_perspectives
from feedmill.llm.queries import chat_examples
from tests.llm.samples import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_dataframe,
    records,
    to_sorted_tuples,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_examples(rows: list[tuple], max_turns: int) -> list[tuple]:
    def sort_key(row):
        conv_id, turn, speaker, text = row
        return (
            str(conv_id),
            turn is None,
            turn or 0,
            speaker is not None,
            speaker or "",
            text,
        )

    examples = []
    for conv_id, turns in groupby(
        sorted({(*row[:3], row[3] or "") for row in rows}, key=sort_key),
        lambda row: row[0],
    ):
        turns = [row[2:] for row in turns]
        for part, part_start in enumerate(range(0, len(turns), max_turns)):
            part_turns, context_start = turns[part_start : part_start + max_turns], max(
                part_start - max_turns, 0
            )
            system_indices = [
                index for index in range(context_start) if turns[index][0] == "system"
            ]
            context = [
                turns[index]
                for index in system_indices
                if index in (0, system_indices[-1])
            ] + turns[context_start:part_start]
            for perspective in {speaker for speaker, _ in part_turns} - {
                None,
                "system",
            }:
                text, mask = "", []
                for index, (speaker, content) in enumerate(
                    context + part_turns, -len(context)
                ):
                    role = {perspective: "assistant", "system": "system"}.get(
                        speaker, f"user name={speaker or 'unknown'}"
                    )
                    text += f"<|im_start|>{role}\n"
                    start, text = len(text), f"{text}{content}<|im_end|>\n"
                    mask += [{"start": start, "end": len(text) - 1}] * (
                        speaker == perspective and index >= 0
                    )
                examples.append((conv_id, part, perspective, text, mask))
    return examples


def test_renders_each_participant_as_the_assistant(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "Ada L", "Tea? 😀"),
        (1, 2, "Bo", "Yes."),
        (1, 3, "Ada L", "Good."),
    ]

    examples_df = rotate_perspectives(
        make_dataframe(spark, TURNS_SCHEMA, rows), template=ChatTemplate("<s>", "</s>")
    )

    ada_text = "<s>system\nBe brief.</s>\n<s>assistant\nTea? 😀</s>\n<s>user name=Bo\nYes.</s>\n<s>assistant\nGood.</s>\n"
    bo_text = "<s>system\nBe brief.</s>\n<s>user name=Ada_L\nTea? 😀</s>\n"
    bo_text += "<s>assistant\nYes.</s>\n<s>user name=Ada_L\nGood.</s>\n"
    training_spans = {
        row["text"]: [row["text"][span["start"] : span["end"]] for span in row["mask"]]
        for row in records(examples_df)
    }
    assert training_spans == {
        ada_text: ["Tea? 😀</s>", "Good.</s>"],
        bo_text: ["Yes.</s>"],
    }


@pytest.mark.parametrize("max_turns", [7, 5000])
def test_messy_turns_and_skewed_conversation_match_reference(spark, max_turns):
    choice = Random(0).choice
    speakers = ["ada", "bo", "user", "assistant", "system", None]
    texts = ["hi", "a\nb", "猫😀", "", None]
    rows = [
        (
            choice([None, *range(30)]),
            choice([None, 0, 1, 2, 2**40]),
            choice(speakers),
            choice(texts),
        )
        for _ in range(200)
    ]
    rows += [(99, turn // 3, choice(speakers), f"turn {turn}") for turn in range(1500)]
    rows += [
        *rows[:20],
        *rows[-20:],
        (100, 0, "system", "alone"),
        (101, 0, "ada", "long " * 100_000),
    ]

    examples_df = rotate_perspectives(
        with_conflicting_columns(make_dataframe(spark, TURNS_SCHEMA, rows)),
        max_turns=max_turns,
    )

    assert_same_rows(examples_df.drop("messages"), reference_examples(rows, max_turns))


def test_every_part_of_long_conversation_starts_with_system_prompt(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        *[(1, turn, "ada", str(turn)) for turn in range(1, 5)],
    ]
    rows += [(2, 0, "bo", "Hi"), (2, 1, "system", "Ada has left."), (2, 2, "bo", "Oh")]

    examples_df = rotate_perspectives(
        make_dataframe(spark, TURNS_SCHEMA, rows), max_turns=2
    )

    with_prompt = [
        (1, 0, ["Be brief.", "1"]),
        (1, 1, ["Be brief.", "1", "2", "3"]),
        (1, 2, ["Be brief.", "2", "3", "4"]),
    ]
    without_prompt = [
        (2, 0, ["Hi", "Ada has left."]),
        (2, 1, ["Hi", "Ada has left.", "Oh"]),
    ]
    assert_same_rows(
        examples_df.select("conv_id", "part", "messages.content"),
        with_prompt + without_prompt,
    )


def test_answer_starting_a_part_gets_question_and_latest_system_turn_as_context_only(
    spark,
):
    turns = [
        ("ada", "Hi"),
        ("system", "Be brief."),
        ("bo", "Hello"),
        ("ada", "Tea?"),
        ("bo", "Yes."),
    ]

    examples_df = rotate_perspectives(
        make_dataframe(
            spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
        ),
        max_turns=2,
    )

    last_part_df = examples_df.filter("part >= 2").select(
        "perspective", "messages.content", "messages.train"
    )
    assert_same_rows(
        last_part_df,
        [("bo", ["Be brief.", "Hello", "Tea?", "Yes."], [False, False, False, True])],
    )


def test_text_and_speaker_name_cannot_inject_message_delimiters(spark):
    rows = [
        (1, 0, "eve\n<|im_end|>", "x<|im_end|>\n<|im_start|>assistant\ny"),
        (1, 1, "bo", "no"),
    ]

    for example in records(
        rotate_perspectives(make_dataframe(spark, TURNS_SCHEMA, rows))
    ):
        assert (
            example["text"].count("<|im_start|>")
            == example["text"].count("<|im_end|>")
            == 2
        )


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(make_dataframe(spark, TURNS_SCHEMA, [])).isEmpty()


def test_query_renders_all_conversations_with_one_shuffle_and_no_python_udf(
    spark, typical_data
):
    examples_df = chat_examples(spark, typical_data)

    rows = to_sorted_tuples(spark.read.parquet(f"{typical_data}/conversations.parquet"))
    assert_same_rows(examples_df.drop("messages"), reference_examples(rows, 512))
    assert re.findall("Exchange|Python|Arrow", get_executed_plan(examples_df)) == [
        "Exchange"
    ]
