"""Synthetic text data for the tests, including many deliberate edge cases."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n ",
    "One",
    "two  WORDS\n",
    "ÉCOLE école İ ß 猫 😀 a b   c\x00d \x1f",
    "it's <|endoftext|> 1234, isn't   it?\n\n",
    "again " * 300,
    "x" * 5000,
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "bigrams component component_id conversation count doc fingerprint ids label licence matches n_removed n_tokens "
    "others part passages perspective place row score seeds speaker tokenizer words"
).split()


class TextGenerator:
    """Generate random words with a Zipf-like frequency distribution, as in natural language."""

    def __init__(
        self, seed: int = 0, syllables: str = "ka lo mi ren tu sa vo né pi dar el um"
    ):
        self.random = Random(seed)
        vocab_rng = Random(syllables)
        syllable_list = syllables.split()
        self.vocabulary = list(
            dict.fromkeys(
                "".join(vocab_rng.choices(syllable_list, k=1 + n % 4))
                for n in range(6000)
            )
        )
        self.weights = list(
            accumulate(1 / (rank + 10) for rank in range(len(self.vocabulary)))
        )

    def words(self, n_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self.weights, k=n_words)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, words: list[str], n_edits: int) -> list[str]:
        """Return a copy of ``words`` with random substitutions, insertions and deletions."""
        words = list(words)
        for _ in range(n_edits):
            index = self.random.randrange(len(words))
            words[index : index + 1] = self.random.choice(
                [["edited"], [words[index], "added"], []]
            )
        return words


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, with null metadata columns in every third row."""
    full_rows = [
        (
            doc_id,
            text,
            *(("en", f"site{index % 2}", len(text or "")) if index % 3 else [None] * 3),
        )
        for index, (doc_id, text) in enumerate(rows)
    ]
    return make_dataframe(spark, DOCUMENTS_SCHEMA, full_rows)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with the edge-case texts, a very long text, a duplicate row, an id with two texts and a null id."""
    generator = TextGenerator(seed=99)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generator.text(60_000), generator.text(70)], first_id
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generator.text(70)),
        (None, generator.text(70)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())
