"""Synthetic posts, messages and tables for the tests. Many are deliberately malformed."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedmill.schemas import ANALYTICS, DATASET_SCHEMAS, PROCESSED, RAW, TOPICS, Topic

INT_MAX = 2**31 - 1
HISTORY_START = datetime(2024, 12, 23, tzinfo=UTC)
STREAM_START = datetime(2025, 1, 14, 8, tzinfo=UTC)


def write_data(data_dir: Path, **datasets: Sequence[dict]) -> str:
    """Write each dataset to ``data_dir`` as Parquet. Omitted datasets are written as empty tables."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in DATASET_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(datasets.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names. Omitted columns become null when written."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def time_text(moment: datetime) -> str:
    return moment.strftime("%a %b %d %H:%M:%S %z %Y")


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``STREAM_START``."""
    return STREAM_START + timedelta(seconds=seconds)


def author(**overrides: Any) -> dict:
    return {
        "id_str": "7",
        "screen_name": "ada",
        "name": "Ada",
        "followers_count": 100,
        "location": "Oslo",
        **overrides,
    }


def post(id_str: str | None, **overrides: Any) -> dict:
    return {
        "id_str": id_str,
        "text": "hello",
        "created_at": time_text(STREAM_START),
        "hashtags": ["#tea"],
        "user": author(),
        "retweet_count": 1,
        "favorite_count": 2,
        "lang": "en",
        **overrides,
    }


def record(tweet: dict, topic: Topic) -> dict:
    """Flatten a nested post into a record with the topic's schema."""
    user = tweet["user"] or {}
    counts = [tweet["retweet_count"], tweet["favorite_count"]]
    tag = (tweet["hashtags"] or ["NoHashtag"])[0]
    screen_name = user.get("screen_name")
    engagement = None if None in counts or sum(counts) > INT_MAX else sum(counts)
    post_id, text, created_at, language = (
        tweet[field] for field in ("id_str", "text", "created_at", "lang")
    )
    analytics_values = [
        user.get("followers_count"),
        engagement,
        language,
        user.get("location") or "Unknown",
    ]
    values_by_topic = {
        RAW: [
            post_id,
            text,
            created_at,
            tag,
            user.get("id_str"),
            screen_name,
            *counts,
            language,
        ],
        PROCESSED: [post_id, text, screen_name, tag, created_at, *counts],
        ANALYTICS: [created_at, user.get("id_str"), screen_name, *analytics_values],
    }
    return dict(zip(topic.columns, values_by_topic[topic], strict=True))


def make_message(
    offset: int,
    value: dict | str | None,
    key: str | None = None,
    seconds: float | None = None,
) -> dict:
    """Build a message on partition 0 that arrives ``seconds`` (default: ``offset``) after ``STREAM_START``."""
    return {
        "msg_key": key,
        "msg_value": json.dumps(value) if isinstance(value, dict) else value,
        "partition_no": 0,
        "msg_offset": offset,
        "arrived_at": at(offset if seconds is None else seconds),
    }


class MessyDataGenerator:
    """Generates low-cardinality data with many ties and duplicates, skewed so one author has a third of the rows."""

    NAMES = ("ada", "Ada", "bo_b", "cy", "dee", "eve9")
    TAGS = ("#tea", "#Tea", "#rain", "#jazz", "#café", "#猫", "#😀", "#\uff21")

    def __init__(self, seed: int):
        self.random = Random(seed)

    def mostly(self, typical: Any, *edge_cases: Any) -> Any:
        return (
            typical if self.random.random() < 0.88 else self.random.choice(edge_cases)
        )

    def author(self) -> dict:
        choice = self.random.choice
        user_id = choice([0, 0, 0, 1, 2, 3, 4, 5, 10])
        return author(
            id_str=self.mostly(str(user_id), None, "", "0 "),
            screen_name=self.mostly(
                self.NAMES[user_id % 6], None, "", "ada ", "Zoë", *self.NAMES
            ),
            followers_count=self.mostly(
                choice([99, 100, 109, 110, 1000]), None, -1, 0, INT_MAX
            ),
            location=self.mostly(
                ["Oslo", "Lima"][user_id % 2],
                None,
                "",
                " ",
                "oslo",
                "Unknown",
                "São Paulo",
            ),
        )

    def post(self, id_str: str | None, moment: datetime) -> dict:
        choice = self.random.choice
        non_utc_time = moment.astimezone(timezone(timedelta(hours=-9, minutes=-30)))
        text = (
            f"hi @{choice(self.NAMES)}, (@{choice(self.NAMES).upper()}) me@example.org"
        )
        tags = [
            self.mostly(choice(self.TAGS), None, "", "#tea ", "NoHashtag")
            for _ in range(choice([1, 2, 4]))
        ]
        return post(
            id_str,
            text=self.mostly(
                text, None, "", 'a "b" \\ {c}\n😀', '{"id_str": "1"}', "@@cy é@dee @zoë"
            ),
            created_at=self.mostly(
                time_text(moment),
                None,
                "",
                "soon",
                "Sun Feb 30 10:00:00 +0000 2025",
                time_text(non_utc_time).upper(),
            ),
            hashtags=self.mostly(tags, None, []),
            user=self.mostly(self.author(), None, dict.fromkeys(author())),
            retweet_count=self.mostly(choice([0, 1, 2, 3]), None, -1, 900),
            favorite_count=self.mostly(
                choice([0, 1, 5]), None, -1, 5000, 70000, INT_MAX
            ),
            lang=self.mostly(choice(["en", "es"]), None, "", "EN", "en "),
        )

    def fresh_posts(self, count: int) -> list[dict]:
        """Generate posts with duplicate ids (some already stored) and values that exceed the column size limits."""
        posts = []
        for _ in range(count):
            id_str = self.mostly(
                str(self.random.randrange(280, 420)), None, "", "9" * 21, "300 "
            )
            base_post = self.post(id_str, at(300 * self.random.randrange(90)))
            boundary_cases = [
                {"lang": "😀" * 10},
                {"lang": "x" * 11},
                {"text": "é" * 32_768},
                {"text": "x" * 65_535},
            ]
            posts.append({**base_post, **self.mostly({}, *boundary_cases)})
        return posts + posts[:10]

    def mistyped(self, fields: dict) -> dict:
        int_fields = [
            name for name, value in fields.items() if isinstance(value, int)
        ] or ["extra"]
        return {
            **fields,
            self.random.choice(int_fields): self.random.choice(
                ["7", 1.5, 3_000_000_000, True, [1]]
            ),
        }

    def message_value(self, fields: dict) -> str | None:
        payload = json.dumps(fields, ensure_ascii=self.random.random() < 0.5)
        schema_mismatches = [
            self.mistyped(fields),
            {**fields, "extra": {"a": [1]}},
            dict(list(fields.items())[:4]),
        ]
        malformed = [
            None,
            "",
            "null",
            "{}",
            payload[:-5],
            f"[{payload}]",
            f"{payload} x",
        ]
        return self.mostly(
            self.mostly(payload, f" {payload}\n", *map(json.dumps, schema_mismatches)),
            *malformed,
        )

    def topic_log(self, posts: Sequence[dict], topic: Topic) -> list[dict]:
        log, offset = [], 2**33
        for index, tweet in enumerate(posts):
            for _ in range(self.mostly(1, 0, 2, 3)):
                offset += self.mostly(1, 2, 10**10)
                key = self.mostly(
                    f"{topic.key_prefix}{tweet['id_str']}",
                    None,
                    topic.key_prefix,
                    "stray",
                )
                seconds = 600 * (index // 5) + self.random.choice([0, 0, 0.5, 600, 601])
                msg = make_message(
                    offset, self.message_value(record(tweet, topic)), key, seconds
                )
                log.append({**msg, "partition_no": self.mostly(0, 1, 2)})
        self.random.shuffle(log)
        return log

    def mends(self, log: Sequence[dict], topic: Topic) -> list[dict]:
        """Generate up to four valid or invalid corrections per message, plus some that match no message in the log."""
        targets = [
            (msg["partition_no"], msg["msg_offset"])
            for msg in log
            for _ in range(self.random.randrange(5))
        ]
        targets += [(7, 7)] * 3
        self.random.shuffle(targets)
        return [
            {
                "mend_id": index,
                "partition_no": partition,
                "msg_offset": offset,
                "msg_value": self.message_value(record(tweet, topic)),
                "mended_at": at(self.random.randrange(5)),
            }
            for index, ((partition, offset), tweet) in enumerate(
                zip(targets, self.fresh_posts(len(targets)))
            )
        ]

    def post_files(self, posts: Sequence[dict]) -> list[dict]:
        elements = [
            self.mostly(
                tweet, self.mistyped(tweet), {**tweet, "user": "x"}, None, 5, "{}"
            )
            for tweet in posts
        ]
        bodies = [
            json.dumps(elements[start : start + 40], indent=2)
            for start in range(0, len(elements), 30)
        ]
        bodies += [
            bodies[0],
            bodies[1][:-20],
            bodies[2] + "]",
            "",
            " ",
            "[]",
            "null",
            json.dumps(posts[0]),
        ]
        self.random.shuffle(bodies)
        return [
            {
                "file_name": f"posts_{index}.json",
                "written_at": at(self.random.randrange(3)),
                "body": body,
            }
            for index, body in enumerate(bodies)
        ]

    def stored_tables(self, count: int) -> dict[str, list[dict]]:
        hours = [
            24 * self.random.choice([0, 1, 2, 9, 14, 20])
            + self.random.choice([0, 1, 23])
            for _ in range(count)
        ]
        posts = [
            self.post(str(n), HISTORY_START + timedelta(hours=hour))
            for n, hour in enumerate(hours)
        ]
        edited = [
            {
                **tweet,
                **self.mostly({}, {"text": None}, {"retweet_count": 8, "lang": "x"}),
            }
            for tweet in posts
        ]
        analytics = [record(tweet, ANALYTICS) for tweet in posts]
        analytics += (
            self.random.choices(analytics, k=40)
            + [dict.fromkeys(ANALYTICS.columns)] * 2
        )
        content_duplicates = [
            {**tweet, "id_str": f"twin{tweet['id_str']}"} for tweet in posts[10:40]
        ]
        return {
            "raw_tweets": [
                record(tweet, RAW) for tweet in posts[5:] + content_duplicates
            ],
            "processed_tweets": [record(tweet, PROCESSED) for tweet in edited[:-5]],
            "analytics_data": [
                {"id": n**4 + 1, **fields} for n, fields in enumerate(analytics)
            ],
        }


def make_messy_datasets(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small datasets with many nulls, ties, duplicates, boundary values and malformed JSON payloads."""
    generator = MessyDataGenerator(seed)
    posts = generator.fresh_posts(220)
    datasets = {
        "posts": posts,
        "post_files": generator.post_files(posts),
        **{topic.log: generator.topic_log(posts, topic) for topic in TOPICS},
        **generator.stored_tables(300),
    }
    return {
        **datasets,
        **{
            topic.mends: generator.mends(datasets[topic.log], topic) for topic in TOPICS
        },
    }
