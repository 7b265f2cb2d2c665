"""Build chat training examples from multi-party conversations, one with each participant as the assistant.

Only DataFrame operations are used. Conversations of up to ``max_turns`` turns are shuffled once. Longer ones are first
split into parts using a chunked window, so no group exceeds ``2 * max_turns`` turns plus two system turns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    isnull,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feedmill.llm.corpus import prepare_join_side
from feedmill.llm.expressions import let, record
from feedmill.operators.windows import rows_before, apply_chunked_window
from feedmill.runtime import materialize

MAX_TURNS = 512
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
TURN_ORDER = ("unnumbered", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``start``, role and optional name, newline, content, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def header(self, message: Column) -> Column:
        return concat(
            lit(self.start),
            concat_ws(" name=", message["role"], message["name"]),
            lit("\n"),
        )

    def render(self, message: Column) -> Column:
        return concat(self.header(message), message["content"], lit(f"{self.end}\n"))

    def defused(self, content: Column) -> Column:
        """Escape start and end markers in the content by inserting a space, to prevent message injection."""
        for marker in (self.start, self.end):
            content = replace(content, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return content


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Return one training example per ``conv_id``, ``part`` and participant (``perspective``).

    ``turns`` must contain ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. In ``messages``
    (role, name, content, train), the participant's turns get the assistant role and are the training targets. The
    speaker "system" keeps the system role, and all other speakers become named users. ``text`` holds the rendered
    messages. ``mask`` lists the ``start:end`` code point spans to train on: the content of each of the participant's
    messages, including its end marker.

    Conversations longer than ``max_turns`` are split into consecutive parts numbered from 0. Each part yields one
    example per participant who speaks in it, so every participant turn is trained on exactly once. Later parts are
    prefixed with context that is excluded from the loss: the conversation's first turn if it is a system turn, the
    latest system turn before the previous part, and the entire previous part.

    Turns are deduplicated and ordered by number (nulls last), then by speaker and text. Null text is treated as
    empty. A null speaker becomes the user "unknown" and is not a participant. Parts without participants produce no
    rows. Rows with a null ``conv_id`` form a single conversation. Other columns are ignored.
    """
    cleaned_turns = turns.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        turns[speaker_col].cast("string").alias("speaker"),
        template.defused(coalesce("text", lit(""))).alias("text"),
    )
    dialogues = (
        _split_conversations(cleaned_turns, max_turns)
        .groupBy("conversation", "part")
        .agg(sort_array(collect_set(struct(*TURN_ORDER, "is_context"))).alias("turns"))
    )
    speakers = F.filter("turns", lambda turn: ~turn["is_context"])["speaker"]
    participants = array_remove(array_distinct(array_compact(speakers)), SYSTEM)
    examples = dialogues.select(
        "conversation.conv_id",
        "part",
        explode(participants).alias("perspective"),
        "turns",
    )
    return (
        examples.withColumn(
            "messages",
            transform("turns", lambda turn: _build_message(turn, col("perspective"))),
        )
        .withColumn(
            "text",
            array_join(
                transform("messages", lambda message: template.render(message)), ""
            ),
        )
        .withColumn("mask", _build_loss_mask(col("messages"), template))
        .drop("turns")
    )


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    long_conversations = prepare_join_side(
        turns.groupBy("conversation").count().filter(col("count") > max_turns)
    )
    unsplit_turns = turns.withColumns(
        {"part": lit(0).cast("long"), "is_context": lit(False)}
    )
    if long_conversations.isEmpty():
        return unsplit_turns
    turns_to_split = materialize(
        turns.join(long_conversations, "conversation", "left_semi").distinct()
    )
    # Sort by a prefix and a hash instead of the full text to keep the window's chunk boundary values small.
    sort_keys = [*TURN_ORDER[:-1], left("text", lit(256)), xxhash64("text")]
    indexed_turns = materialize(
        apply_chunked_window(
            turns_to_split, ["conversation"], sort_keys, place=rows_before()
        )
    )
    position = col("place")
    part_turns = indexed_turns.withColumn("part", floor(position / max_turns))
    context_turns = _get_context_turns(part_turns).withColumn("is_context", lit(True))
    split_turns = (
        part_turns.withColumn("is_context", lit(False))
        .unionByName(context_turns)
        .drop("place")
    )
    return unsplit_turns.join(
        long_conversations, "conversation", "left_anti"
    ).unionByName(split_turns)


def _get_context_turns(turns: DataFrame) -> DataFrame:
    """Return the earlier turns to prepend to each ``part`` as context."""
    system_position = when(col("speaker") == SYSTEM, col("place"))
    parts = turns.groupBy("conversation", "part").agg(
        F.min(system_position).alias("first"), F.max(system_position).alias("last")
    )
    window = (
        Window.partitionBy("conversation")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -2)
    )
    initial_position = F.min(when(col("first") == 0, col("first"))).over(window)
    latest_position = F.max("last").over(window)
    prompt_positions = parts.withColumn(
        "places", array_distinct(array(initial_position, latest_position))
    )
    prompt_keys = prompt_positions.select(
        "conversation", "part", explode("places").alias("place")
    )
    previous_part_turns = turns.withColumn("part", col("part") + 1)
    return previous_part_turns.unionByName(
        prompt_keys.join(turns.drop("part"), ["conversation", "place"])
    )


def _build_message(turn: Column, perspective: Column) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(perspective)
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise("user")
    )
    name = regexp_replace(
        coalesce(turn["speaker"], lit(UNKNOWN_SPEAKER)), r"[^\p{L}\p{M}\p{N}.@-]", "_"
    )
    is_target = is_assistant & ~turn["is_context"]
    return record(
        role=role,
        name=when(role == "user", name),
        content=turn["text"],
        train=is_target,
    )


def _build_loss_mask(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(state: Column, message: Column) -> Column:
        def update_state(start: Column) -> Column:
            span = record(
                start=start, end=start + length(message["content"]) + len(template.end)
            )
            spans = when(
                message["train"], array_append(state["spans"], span)
            ).otherwise(state["spans"])
            return record(length=span["end"] + 1, spans=spans)

        return let(state["length"] + length(template.header(message)), update_state)

    initial = record(
        length=lit(0), spans=array().cast("array<struct<start:int, end:int>>")
    )
    return aggregate(messages, initial, accumulate_spans, lambda state: state["spans"])
