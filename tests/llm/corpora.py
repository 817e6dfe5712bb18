"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Internal column names of the operators that may collide with columns in the caller's table.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "version",
    "cut",
    "base",
    "found",
    "bucket",
    "site",
    "group",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's we'll they'VE ''s 's 12 345.6 x²",
    "a  b   c\n\n d \n\te \r\n",
    "no break   x   y　\n z\x85 w\x1c \x1f v᠎ ​ u",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ café ́x 한국어 가",
    "日本語のテキスト。🙂🙂 👩‍👩‍👧 \U0010ffff \x00nul",
    "new\U000323b0's letters \U00010d4a's a\ua7ceb 1\U00011de02",
    "<|endoftext|> a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>\n",
    "a" * 3001 + " " * 700 + "ab" * 900 + "\n" * 300 + "=" * 1025,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences and lines from random syllables, so repeated phrases are unlikely."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouä"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = (
        ".\n" if n % 30 == 0 else ". " if n % 10 == 0 else " "
        for n in range(1, n_words + 1)
    )
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(". \n") + "."
    )


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case and long texts, a duplicate row, an ID with two texts, and two null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text("long", 60_000)),
        *[(100, generate_text("twice", 80))] * 2,
        (101, generate_text("one text", 70)),
        (101, generate_text("another text", 70)),
        (None, generate_text("nameless", 60)),
        (None, None),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_preserves_conflicting_columns(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
