"""Schemas for nested posts, topic messages and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


AUTHOR_SCHEMA = _struct(
    id_str=STRING, screen_name=STRING, name=STRING, followers_count=INT, location=STRING
)

POST_SCHEMA = _struct(
    id_str=STRING,
    text=STRING,
    created_at=STRING,
    hashtags=ArrayType(STRING),
    user=AUTHOR_SCHEMA,
    retweet_count=INT,
    favorite_count=INT,
    lang=STRING,
)

POST_FILE_SCHEMA = _struct(file_name=STRING, written_at=TIMESTAMP, body=STRING)

MESSAGE_SCHEMA = _struct(
    msg_key=STRING,
    msg_value=STRING,
    partition_no=BIGINT,
    msg_offset=BIGINT,
    arrived_at=TIMESTAMP,
)

# A corrected value for one message, submitted by an operator.
CORRECTION_SCHEMA = _struct(
    mend_id=BIGINT,
    partition_no=BIGINT,
    msg_offset=BIGINT,
    msg_value=STRING,
    mended_at=TIMESTAMP,
)

# The columns that uniquely identify a message within its topic, and the sort keys for arrival order.
MESSAGE_ID_COLUMNS = ("partition_no", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", "partition_no", "msg_offset")


@dataclass(frozen=True)
class Field:
    """A table column with an optional maximum length in code points or UTF-8 bytes."""

    name: str
    type: DataType = STRING
    max_chars: int | None = None
    max_bytes: int | None = None


def build_schema(fields: tuple[Field, ...]) -> StructType:
    return _struct(**{field.name: field.type for field in fields})


@dataclass(frozen=True)
class Table:
    """A warehouse table. Its first column is the primary key, which comes from the record unless it is generated.

    In a folder warehouse, a table that is ``partitioned_by`` its last column has one subdirectory per partition value.
    """

    name: str
    fields: tuple[Field, ...]
    generated_key: bool = False
    partitioned_by: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return build_schema(self.fields)

    def traced(self) -> Table:
        """Return a copy of this table with lineage columns for the source message's partition and offset."""
        return replace(
            self,
            fields=(
                *self.fields,
                *(Field(name, BIGINT) for name in MESSAGE_ID_COLUMNS),
            ),
        )


# The three warehouse tables, with the length limits of their VARCHAR and TEXT database columns.
RAW_TWEETS = Table(
    "raw_tweets",
    (
        Field("id_str", max_chars=20),
        Field("text", max_bytes=65_535),
        Field("created_at", max_chars=50),
        Field("hashtags", max_chars=255),
        Field("user_id", max_chars=20),
        Field("user_name", max_chars=50),
        Field("retweet_count", INT),
        Field("favorite_count", INT),
        Field("lang", max_chars=10),
    ),
)

PROCESSED_TWEETS = Table(
    "processed_tweets",
    (
        Field("tweet_id", max_chars=20),
        Field("text", max_bytes=65_535),
        Field("user", max_chars=50),
        Field("hashtags", max_chars=255),
        Field("timestamp", max_chars=50),
        Field("retweets", INT),
        Field("likes", INT),
    ),
)

ANALYTICS_DATA = Table(
    "analytics_data",
    (
        Field("id", BIGINT),
        Field("timestamp", max_chars=50),
        Field("user_id", max_chars=20),
        Field("username", max_chars=50),
        Field("followers", INT),
        Field("engagement", INT),
        Field("language", max_chars=10),
        Field("location", max_chars=100),
    ),
    generated_key=True,
)

WAREHOUSE_TABLES = (RAW_TWEETS, PROCESSED_TWEETS, ANALYTICS_DATA)


@dataclass(frozen=True)
class Topic:
    """A stream of keyed JSON messages, each containing one record for ``table``.

    ``log`` is the dataset name of the topic's message log in a data directory. A message key is ``key_prefix``
    followed by the post id, and ``time_field`` is the record field that holds the post timestamp.
    """

    name: str
    log: str
    key_prefix: str
    table: Table
    time_field: str

    @property
    def mends(self) -> str:
        """The dataset name of this topic's message corrections in a data directory."""
        return self.log.replace("_topic", "_mends")

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.table.fields[1:] if self.table.generated_key else self.table.fields

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return build_schema(self.fields)


RAW = Topic("raw_tweets", "raw_topic", "raw_", RAW_TWEETS, "created_at")
PROCESSED = Topic(
    "processed_tweets", "processed_topic", "proc_", PROCESSED_TWEETS, "timestamp"
)
ANALYTICS = Topic(
    "analytics", "analytics_topic", "analytics_", ANALYTICS_DATA, "timestamp"
)

TOPICS = (RAW, PROCESSED, ANALYTICS)

# The schema of every dataset that a data directory may contain, keyed by dataset name.
DATASET_SCHEMAS = {
    "posts": POST_SCHEMA,
    "post_files": POST_FILE_SCHEMA,
    **{topic.log: MESSAGE_SCHEMA for topic in TOPICS},
    **{topic.mends: CORRECTION_SCHEMA for topic in TOPICS},
    **{table.name: table.schema for table in WAREHOUSE_TABLES},
}
