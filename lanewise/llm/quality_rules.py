"""Rule-based cleaning: drop low-quality lines, then reject documents that lose too much text.

Runs as a single projection of built-in functions, with no shuffle and no step more expensive than
sorting a text's words. Words are runs of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from lanewise.llm.frames import (
    get_struct_fields,
    let,
    evaluate_once,
    unwrap_rows,
    wrap_rows,
)

_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*(?:\s|$)|[。！？]"""
_PUNCTUATION_RUN = r"[#*$%&|<>~^=!?]{2,}"
_MENU_SEPARATOR = r"\s[|>»›•·/]\s"

# Menu and pagination labels that appear on a line of their own.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "skip to content",
)
# Banner and footer phrases. Licence notices are omitted so that the licence scan can find them.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "our newsletter",
    "privacy policy",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document or a line."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    # Longer lines are treated as prose, even if they contain a boilerplate phrase.
    max_boilerplate_words: int = 25
    # A line with two or more menu separators, or punctuation runs, must exceed this words-per-mark ratio.
    min_words_per_mark: int = 4


def apply_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute metrics for each full text, clean it, and flag whether to keep it. Adds:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
      one) and `n_repeat_words` (words in a trigram that occurs more than once in the text);
    - `base_failed`, true if the text is too short or too repetitive before cleaning;
    - `kept`, false if `base_failed` or cleaning removes over `max_lost_percent` of the characters;
    - `clean_text`, `lost_share`, and the number of lines each rule removed: `n_navigation_lines`,
      `n_boilerplate_lines` (which includes duplicate lines) and `n_punctuation_lines`.

    A null text is treated as empty: all its metrics are 0 and it is not kept. Rows are evaluated
    independently, regardless of their ids.
    """
    text = coalesce("row.text", lit(""))
    rows = wrap_rows(docs).withColumn(
        "base", evaluate_once(_compute_text_metrics(text))
    )
    rows = rows.withColumn("cleaned", evaluate_once(_clean_text(text, thresholds)))
    base = get_struct_fields(rows, "base")
    cleaned = get_struct_fields(rows, "cleaned")
    base_failed = (base["n_words"] < thresholds.min_words) | (
        100 * base["n_repeat_words"] > thresholds.max_repeat_percent * base["n_words"]
    )
    is_kept = ~base_failed & (
        cleaned["lost_share"] <= thresholds.max_lost_percent / 100
    )
    return unwrap_rows(
        rows, {**base, "base_failed": base_failed, "kept": is_kept, **cleaned}
    )


def _compute_text_metrics(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count(text, _SYMBOL),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return let(regexp_extract_all(text, lit(_WORD), 0), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Integers sort much faster than strings, so only trigrams that share a hash are compared as text.
    """

    def pack_hash_and_position(pos: Column) -> Column:
        trigram_hash = F.hash(words[pos], words[pos + 1], words[pos + 2])
        return shiftleft(trigram_hash.cast("bigint"), 32) + pos

    def build_trigram_struct(pos: Column) -> Column:
        trigram = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(trigram.alias("phrase"), pos.alias("at"))

    hashed = transform(sequence(lit(0), size(words) - 3), pack_hash_and_position)
    candidates = _filter_duplicate_keys(hashed, lambda packed: shiftright(packed, 32))
    positions = transform(
        candidates, lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    repeated = _filter_duplicate_keys(
        transform(positions, build_trigram_struct), lambda entry: entry["phrase"]
    )
    covered = transform(repeated["at"], lambda pos: array(pos, pos + 1, pos + 2))
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose `key` occurs more than once. The key must lead their sort order."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                key(get(sorted_values, i + step)) == key(value) for step in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_values, has_duplicate_key)

    return let(sort_array(values), filter_adjacent_duplicates)


def _clean_text(text: Column, thresholds: QualityThresholds) -> Column:
    def classify_line(line: Column, index: Column) -> Column:
        # Blank lines are formatting. Append their index so that they survive deduplication.
        dedup_key = when(line.rlike(_WORD), line).otherwise(
            concat_ws("\n", line, index)
        )
        return struct(
            dedup_key.alias("line"), _first_failed_rule(line, thresholds).alias("fault")
        )

    def build_result(
        lines: Column, valid_lines: Column, unique_lines: Column
    ) -> Column:
        def count_failures(rule: str) -> Column:
            return size(
                F.filter(lines["fault"], lambda failed_rule: failed_rule == rule)
            )

        def build_summary(clean_text: Column) -> Column:
            lost_share = (length(text) - length(clean_text)) / greatest(
                length(text), lit(1)
            )
            n_duplicates = size(valid_lines) - size(unique_lines)
            return struct(
                clean_text.alias("clean_text"),
                lost_share.alias("lost_share"),
                count_failures("navigation").alias("n_navigation_lines"),
                (count_failures("boilerplate") + n_duplicates).alias(
                    "n_boilerplate_lines"
                ),
                count_failures("punctuation").alias("n_punctuation_lines"),
            )

        output_lines = transform(
            unique_lines, lambda line: substring_index(line, "\n", 1)
        )
        return let(array_join(output_lines, "\n"), build_summary)

    def filter_and_deduplicate(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line["fault"].isNull())["line"]
        return let(
            array_distinct(valid_lines),
            lambda unique_lines: build_result(lines, valid_lines, unique_lines),
        )

    return let(transform(split(text, "\n"), classify_line), filter_and_deduplicate)


def _first_failed_rule(line: Column, thresholds: QualityThresholds) -> Column:
    """Return the first rule that a line fails, or null. Ordinary lines skip the full word count."""

    def has_too_many_marks(pattern: str) -> Column:
        n_words = _count(line, _WORD)
        return let(
            _count(line, pattern),
            lambda n: (n >= 2) & (n * thresholds.min_words_per_mark >= n_words),
        )

    def contains_boilerplate(lowered: Column) -> Column:
        return reduce(Column.__or__, map(lowered.contains, BOILERPLATE_PHRASES))

    is_nav_label = line.rlike(
        rf"^\P{{L}}*+(?i:{'|'.join(NAVIGATION_LABELS)})\P{{L}}*+$"
    )
    is_short = _count(line, _WORD) <= thresholds.max_boilerplate_words
    return (
        when(~line.rlike(_WORD), lit(None))
        .when(is_nav_label | has_too_many_marks(_MENU_SEPARATOR), "navigation")
        .when(let(lower(line), contains_boilerplate) & is_short, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END) | has_too_many_marks(_PUNCTUATION_RUN),
            "punctuation",
        )
    )


def _count(text: Column, pattern: str) -> Column:
    return size(regexp_extract_all(text, lit(pattern), 0))
