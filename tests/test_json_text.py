"""Tests comparing strict JSON parsing with Python's parser. Inputs are synthetic, and most are deliberately corrupted."""

from __future__ import annotations

import json
from collections import Counter
from random import Random
from typing import Any

import pytest
from pyspark.sql.functions import col

from feedmill.audits.topics import message_schema_drift
from feedmill.functions import json_text
from feedmill.operators.records import decode
from feedmill.schemas import PROCESSED
from feedmill.sources.post_files import split_files, parse_posts
from tests.samples import INT_MAX, at, make_message, write_data
from tests.support import assert_same_rows, evaluate, make_dataframe, records

MALFORMED = object()

EDGE_CASE_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    '"{}"',
    "{}",
    " {} \n",
    "[]",
    '[{"likes": 1}]',
    '{"user": "a", "likes": 1',
    '{"user": "a"} x',
    '{"user": "a"}}',
    '{"user": "a"}]',
    '{"user": "a"},{"user": "b"}',
    '{"user": "a"}{"user": "b"}',
    '{"user": "a",}',
    "{'user': 'a'}",
    '{"user": "a\nb"}',
    '{"other": "\\x", "user": "a"}',
    '{"user": "} \\" \\u00e9 \\ud83d\\ude00", "other": {"a": {"b": []}}}',
    '{"User": "a", "LIKES": 1}',
    '{"user": 12, "likes": "7"}',
    '{"user": true, "likes": 1.0}',
    '{"user": [1, "a"], "likes": 1e2}',
    '{"user": {"a": null}, "likes": [1]}',
    '{"likes": 5E0, "user": ""}',
    '{"likes": NaN}',
    '{"likes": 01}',
    '{"likes": -0}',
    '{"likes": ""}',
    '{"likes": {"a": 1, "a": 2}, "user": "a"}',
    '{"likes": 1, "likes": 2, "user": "a", "user": null}',
    '{"likes": [{"a": 1, "a": 2}, 3], "user": "a"}',
    '{"likes": 1, "likes": "1"}',
    '{"likes": 1, "likes": 1.0}',
    '{"retweets": "x", "li\\u006bes": 4}',
    '{"likes": "1", "likes": 2}',
    '{"_broken_text": "x", "user": "a"}',
    '{"": 1, "a b": null, "a: STRING, b": "c"}',
    "OBJECT<likes: BIGINT>",
    *[
        f'{{"likes": {number}}}'
        for number in (INT_MAX, INT_MAX + 1, -INT_MAX - 1, -INT_MAX - 2, 10**25, 10**45)
    ],
]


def make_corrupted_texts(text: str, count: int) -> list[str]:
    """Return copies of the text, each with at most one random insertion, deletion or replacement."""
    rng = Random(0)
    tokens = ["", "", *'{}[]",:\\ 0-.e', "null"]
    positions = [rng.randrange(len(text) + 1) for _ in range(count)]
    return [
        text[:pos] + rng.choice(tokens) + text[pos + rng.randrange(2) :]
        for pos in positions
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return EDGE_CASE_JSON + make_corrupted_texts(
        '{"user": "a}b", "other": [{"c": 1.5}, "d"], "likes": 120}', 1500
    )


def parsed(text: str | None) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def expected_record(text: str | None) -> tuple:
    fields = parsed(text)
    if not isinstance(fields, dict):
        return text, False, None, None
    user = fields.get("user")
    likes = fields.get("likes")
    if user is not None and not isinstance(user, str):
        user = json.dumps(user, separators=(",", ":"))
    return (
        text,
        True,
        user,
        likes if type(likes) is int and -INT_MAX - 1 <= likes <= INT_MAX else None,
    )


@pytest.mark.parametrize("only", [None, ["user", "likes"]])
def test_decode_matches_strict_parser(spark, texts, only):
    decoded_df = decode(
        make_dataframe(spark, "msg_value string", zip(texts)), PROCESSED, only
    )

    assert_same_rows(
        decoded_df.select("msg_value", "well_formed", "user", "likes"),
        map(expected_record, texts),
    )


def test_schema_drift_uses_last_value_of_each_top_level_field(spark, texts, tmp_path):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    objects = [fields for fields in map(parsed, texts) if isinstance(fields, dict)]
    type_counts = Counter(
        (name, json_types.get(type(value), "null"))
        for fields in objects
        for name, value in fields.items()
    )

    drift_df = message_schema_drift(
        spark,
        write_data(
            tmp_path, raw_topic=[make_message(*args) for args in enumerate(texts)]
        ),
    )

    assert_same_rows(
        drift_df.select("field", "json_type", "messages"),
        [(*key, count) for key, count in type_counts.items()],
    )


def test_array_extraction_returns_all_elements_or_null(spark):
    bodies = [
        *EDGE_CASE_JSON,
        "[[]]",
        "[1],[2]",
        *make_corrupted_texts(
            '[{"a": "]"}, null, "{\\"a\\": 1}", [{}], 5, {"b": [1]}]', 1000
        ),
    ]

    results = evaluate(
        spark, json_text.extract_array_objects(col("value")), "string", bodies
    )

    for body, elements in zip(bodies, results, strict=True):
        if isinstance(items := parsed(body), list):
            objects = [item if isinstance(item, dict) else None for item in items]
            assert [
                element and json.loads(element) for element in elements
            ] == objects, body
        else:
            assert elements is None, body


def test_type_mismatch_does_not_affect_other_post_fields(spark):
    elements = [
        {
            "hashtags": "#a",
            "user": [1],
            "retweet_count": "1",
            "id_str": 1,
            "lang": "en",
        },
        {"hashtags": {"a": [1]}, "user": "", "id_str": "2", "lang": "en"},
        {
            "hashtags": ["#a", None, 5],
            "user": {"followers_count": 1.5, "name": "Ada"},
            "id_str": "3",
            "lang": "en",
        },
        {"user": [{"name": "Bo"}], "hashtags": "", "id_str": "4", "lang": "en"},
    ]
    files_df = make_dataframe(
        spark,
        "file_name string, written_at timestamp, body string",
        [("a", at(0), json.dumps(elements))],
    )

    posts_df = parse_posts(split_files(files_df))
    result_df = posts_df.select(
        "position", "id_str", "hashtags", "user.name", "retweet_count", "lang"
    )

    assert_same_rows(
        result_df,
        [
            (1, "1", None, None, None, "en"),
            (2, "2", None, None, None, "en"),
            (3, "3", ["#a", None, "5"], "Ada", None, "en"),
            (4, "4", None, None, None, "en"),
        ],
    )


def test_json_round_trip_preserves_values_and_nulls(spark):
    rows = [(None, None), ("", 0), ('"q" \\ }\n\t 😀', -INT_MAX - 1)]
    encoded_df = make_dataframe(spark, "user string, likes int", rows).select(
        json_text.to_json_object(col("user"), col("likes")).alias("msg_value")
    )

    assert {tuple(json.loads(row["msg_value"])) for row in records(encoded_df)} == {
        ("user", "likes")
    }
    assert_same_rows(decode(encoded_df, PROCESSED).select("user", "likes"), rows)
