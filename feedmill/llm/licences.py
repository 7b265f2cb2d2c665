"""Licence text and notice detection by template matching, using the Dice coefficient over word bigrams.

A licence may be a whole file or a small part of one, so each text is compared in full and by paragraph, line and
sentence. Long templates are also compared with the most similar word span, regardless of those boundaries.
Short notices must match such a span verbatim, because notices differ by only a word or two.

Two bounds prune nearly all comparisons with no false negatives. To reach a Dice coefficient of t against a template
with n bigrams, the document must contain at least n t / (2 - t) of them, and the passage must have between
n t / (2 - t) and n (2 - t) / t bigrams.

The scan is one array expression per row with the templates as a literal, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    contains,
    exists,
    explode,
    expr,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from feedmill.llm.expressions import let, record
from feedmill.llm.licence_templates import TEMPLATES
from feedmill.operators.columns import with_pushdown_barrier

MIN_DICE = 0.8
NOTICE_BIGRAMS = 20
EPSILON = 1e-9
TEMPLATE_TYPE = (
    "array<struct<licence:string, words:array<string>, bigrams:array<long>,"
    " min_size:int, max_size:int, max_length:int>>"
)
COPYRIGHT_HOLDER_PATTERN = r"copyright (\(c\) |© )?\d{4}[^.,;\n]*"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each document's ``doc_id``, its primary ``licence`` and ``dice`` score, and all ``matches``.

    ``templates`` holds (licence name, text) pairs. Matching ignores case, punctuation, line breaks, the spelling
    "licence" and the holder and year in copyright lines. A passage matches its most similar template if the score is
    at least ``min_dice``; ties go to the name that sorts last. ``matches`` lists the largest match per licence as
    ``shared`` bigram count, ``dice``, ``licence`` and normalised ``passage``. It is sorted largest first and excludes
    matches contained in a larger one.

    Texts with no match, including null and empty ones, get a null licence and score and no matches. Duplicate rows
    produce identical results, and other columns are ignored.
    """
    prepared = _prepare_templates(docs.sparkSession, templates, min_dice)
    vocabulary = ", ".join(
        sorted(
            {f"{bigram}L" for template in prepared for bigram in template["bigrams"]}
        )
    )
    all_templates = from_json(lit(json.dumps(prepared)), TEMPLATE_TYPE)

    def find_candidates(in_vocab: Column) -> Column:
        candidates = F.filter(
            all_templates, lambda template: size(in_vocab) >= template["min_size"]
        )
        return F.filter(
            candidates,
            lambda template: _count_shared_bigrams(in_vocab, template)
            >= template["min_size"],
        )

    def find_matches(candidates: Column) -> Column:
        long_templates = F.filter(
            candidates, lambda template: size(template["bigrams"]) > NOTICE_BIGRAMS
        )
        spans = transform(
            long_templates,
            lambda template: _find_best_span(
                col("words"), col("bigrams"), template, min_dice
            ),
        )
        segments = transform(
            _split_passages(col("text")), lambda segment: words(segment)
        )
        passages = concat(
            segments,
            array_compact(spans),
            _find_verbatim_notices(col("words"), candidates),
        )
        matches = transform(
            passages, lambda passage: _find_best_match(passage, candidates, min_dice)
        )
        return when(
            size(candidates) > 0, let(array_compact(matches), _keep_maximal_matches)
        ).otherwise(array())

    tokenized_df = docs.select("doc_id", "text", words(col("text")).alias("words"))
    tokenized_df = tokenized_df.withColumn("bigrams", bigrams(col("words")))
    in_vocab = array_distinct(
        expr(f"filter(bigrams, bigram -> bigram IN ({vocabulary or 'NULL'}))")
    )
    top_match = get("matches", 0)
    return with_pushdown_barrier(
        tokenized_df, "matches", let(let(in_vocab, find_candidates), find_matches)
    ).select(
        "doc_id",
        top_match["licence"].alias("licence"),
        top_match["dice"].alias("dice"),
        "matches",
    )


def words(text: Column) -> Column:
    """Split text into lowercase words, stripping the year and holder from copyright lines."""
    normalised = replace(lower(coalesce(text, lit(""))), lit("licence"), lit("license"))
    return regexp_extract_all(
        regexp_replace(normalised, COPYRIGHT_HOLDER_PATTERN, " "),
        lit(r"[\p{L}\p{N}]+"),
        0,
    )


def bigrams(words: Column) -> Column:
    """Hash each pair of consecutive words."""
    return transform(
        F.slice(words, 2, size(words)), lambda word, i: xxhash64(words[i], word)
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> list[dict]:
    """Compute each template's distinct bigrams and the size bounds for a matching passage."""
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    ratio = min_dice / (2 - min_dice)
    pairs = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    raw_df = (
        spark.range(1)
        .select(explode(pairs).alias("pair"))
        .selectExpr("pair[0] AS licence", "pair[1] AS text")
    )
    hashed_df = raw_df.withColumn("words", words(col("text"))).select(
        "licence", "words", bigrams(col("words"))
    )
    return [
        {
            "licence": licence,
            "words": template_words,
            "bigrams": distinct_bigrams,
            "min_size": math.ceil(len(distinct_bigrams) * ratio - EPSILON),
            "max_size": math.floor(len(distinct_bigrams) / ratio + EPSILON),
            "max_length": math.floor(len(template_bigrams) / ratio + EPSILON),
        }
        for licence, template_words, template_bigrams in hashed_df.collect()
        if (distinct_bigrams := sorted(set(template_bigrams)))
    ]


def _split_passages(text: Column) -> Column:
    # Any line with no letters or digits, such as a bare comment marker, ends a paragraph.
    paragraphs = split(text, r"(?=\n[^\p{L}\p{N}\n]*\n)")
    lines = split(text, r"\n")
    sentences = split(text, r"(?<=[.!?])\s+")
    return array_distinct(concat(array(text), paragraphs, lines, sentences))


def _find_verbatim_notices(words: Column, templates: Column) -> Column:
    """Return the words of each short template that appears verbatim in ``words``."""

    def join_padded(words: Column) -> Column:
        return concat(lit(" "), array_join(words, " "), lit(" "))

    notices = F.filter(
        templates, lambda template: size(template["bigrams"]) <= NOTICE_BIGRAMS
    )["words"]
    return let(
        join_padded(words),
        lambda text: F.filter(
            notices, lambda notice: contains(text, join_padded(notice))
        ),
    )


def _find_best_span(
    words: Column, doc_bigrams: Column, template: Column, min_dice: float
) -> Column:
    """Return the word span most similar to a template, or null if no span within its size bounds matches.

    Extending a span by another template bigram (a *hit*) never lowers the Dice coefficient. So a span is scored only
    if it begins at the start of a run of hits, stops at the end of one, and contains enough hits.
    """
    min_hits = template["min_size"]
    max_length = template["max_length"]

    def search_spans(hits: Column) -> Column:
        def within_max_length(first: Column, last: Column) -> Column:
            return get(hits, last) - hits[first] < max_length

        def is_run_end(hit_idx: Column) -> Column:
            return ~(get(hits, hit_idx + 1) - get(hits, hit_idx)).eqNullSafe(1)

        def find_best_span_from(start: Column, first: Column) -> Column:
            def score_span(last: Column) -> Column:
                length = hits[last] - start + 1
                dice = let(
                    array_distinct(F.slice(doc_bigrams, start + 1, length)),
                    lambda bigram_set: _dice_coefficient(bigram_set, template),
                )
                return record(dice=dice, length=length, start=start)

            candidate_ends = sequence(first + min_hits - 1, first + max_length - 1)
            valid_ends = F.filter(
                candidate_ends,
                lambda last: within_max_length(first, last) & is_run_end(last),
            )
            is_valid_start = is_run_end(first - 1) & within_max_length(
                first, first + min_hits - 1
            )
            return when(is_valid_start, array_max(transform(valid_ends, score_span)))

        return array_max(transform(hits, find_best_span_from))

    def extract_if_match(span: Column) -> Column:
        return when(
            span["dice"] >= min_dice,
            F.slice(words, span["start"] + 1, span["length"] + 1),
        )

    hits = transform(
        doc_bigrams,
        lambda bigram, pos: when(array_contains(template["bigrams"], bigram), pos),
    )
    return let(let(array_compact(hits), search_spans), extract_if_match)


def _count_shared_bigrams(bigram_set: Column, template: Column) -> Column:
    return size(array_intersect(bigram_set, template["bigrams"]))


def _dice_coefficient(bigram_set: Column, template: Column) -> Column:
    return (
        2
        * _count_shared_bigrams(bigram_set, template)
        / (size(bigram_set) + size(template["bigrams"]))
    )


def _find_best_match(passage: Column, candidates: Column, min_dice: float) -> Column:
    def find_best_template(bigram_set: Column) -> Column:
        def score_template(template: Column) -> Column:
            return record(
                dice=_dice_coefficient(bigram_set, template),
                licence=template["licence"],
                shared=_count_shared_bigrams(bigram_set, template),
            )

        eligible = F.filter(
            candidates,
            lambda template: size(bigram_set).between(
                template["min_size"], template["max_size"]
            ),
        )
        return array_max(transform(eligible, score_template))

    def apply_threshold(match: Column) -> Column:
        fields = {name: match[name] for name in ("shared", "dice", "licence")}
        return when(
            match["dice"] >= min_dice,
            record(**fields, passage=array_join(passage, " ")),
        )

    return let(
        let(array_distinct(bigrams(passage)), find_best_template), apply_threshold
    )


def _keep_maximal_matches(matches: Column) -> Column:
    """Keep the largest match per licence that is not contained in a larger match, sorted largest first."""

    def append_if_maximal(acc: Column, match: Column) -> Column:
        def supersedes_match(other: Column) -> Column:
            return (other["licence"] == match["licence"]) | contains(
                other["passage"], match["passage"]
            )

        return when(exists(acc, supersedes_match), acc).otherwise(
            array_append(acc, match)
        )

    initial = array().cast(
        "array<struct<shared:int, dice:double, licence:string, passage:string>>"
    )
    return aggregate(sort_array(matches, asc=False), initial, append_if_maximal)
