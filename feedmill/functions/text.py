"""Extraction and normalization of hashtags, mentions and other tokens in post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)

# Placeholder values for a post with no hashtags and an author with no location.
NO_HASHTAG = "NoHashtag"
UNKNOWN_LOCATION = "Unknown"

# Captures the name after an @. The @ must not follow a name character, which excludes email addresses.
MENTION_PATTERN = r"@(?<![A-Za-z0-9_]@)([A-Za-z0-9_]+)"

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Matches a whole whitespace-delimited token that contains a hashtag, mention or URL.
NON_PROSE_PATTERN = r"(?<!\S)\S*?(?:[#@]|://)\S*"


def first_tag(tags: Column) -> Column:
    """Return the first tag, even if it is null or empty, or ``NO_HASHTAG`` if there are no tags."""
    return when(size(tags) > 0, get(tags, 0)).otherwise(NO_HASHTAG)


def location_or_unknown(location: Column) -> Column:
    return when(location != "", location).otherwise(UNKNOWN_LOCATION)


def normalize_tag(tag: Column) -> Column:
    """Lowercase a tag, or return null if it is empty or the ``NO_HASHTAG`` placeholder."""
    return when(~tag.isin("", NO_HASHTAG), lower(tag))


def normalize_tag_list(tags: Column) -> Column:
    """Lowercase an array of tags, dropping null and empty elements."""
    return transform(F.filter(tags, lambda tag: tag != ""), lambda tag: lower(tag))


def extract_mentioned_names(text: Column) -> Column:
    """Return the distinct lowercase screen names mentioned in the text."""
    names = regexp_extract_all(text, lit(MENTION_PATTERN), 1)
    return array_distinct(transform(names, lambda name: lower(name)))


def extract_words(text: Column) -> Column:
    """Tokenize the text into lowercase words, dropping punctuation, hashtags, mentions and URLs."""
    return regexp_extract_all(
        lower(regexp_replace(text, NON_PROSE_PATTERN, "")), lit(WORD_PATTERN), 0
    )


def extract_after_prefix(text: Column, prefix: str) -> Column:
    """Return the substring after a leading ``prefix``, or null if the prefix is missing or nothing follows it."""
    return when(
        text.startswith(prefix) & (text != prefix), substr(text, lit(len(prefix) + 1))
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true."""
    return concat_ws(
        ",", *[when(condition, lit(name)) for name, condition in conditions.items()]
    )
