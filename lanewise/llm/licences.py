"""Finding the licences that documents declare, with built-in functions only.

A text is cut into sentences, and each is normalised and looked up among the known licence
sentences. That turns the text into a sequence of identifiers, against which the rules are tried in
order. Only whole sentences count, so prose that mentions or denies a licence declares none.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    format_string,
    from_json,
    get,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from lanewise.llm.frames import let, evaluate_once, unwrap_rows, wrap_rows
from lanewise.llm.licence_rules import RULES, SENTENCES, LicenceRule

MAX_GAP = 2

_UNKNOWN = "?"
_SENTENCE_END = r"[.!?](?<!\bv\.)[\"')]{0,3}\s"
_COMMENT_MARGIN = r"[ \t\r#*/;-]*+"
# A text is read twice, since a line break may end a notice or merely wrap a sentence of a header.
_SENTENCE_BREAKS = (
    rf"{_SENTENCE_END}|\n",
    rf"{_SENTENCE_END}|:{_COMMENT_MARGIN}\n|\n{_COMMENT_MARGIN}\n|(?m:^){_COMMENT_MARGIN}copyright (?:\(c\)|©|\d)[^\n.]*+",
)
_WORK = (
    "article|code|content|document|file|library|page|program|project|software|text|work"
)
_PLACE = "page|repository|site|website|wiki"
_SUBJECT = rf"(?:(?:all|the|these|this) )?(?:source )?(?:{_WORK})s?(?: [io]n this (?:{_PLACE}))?"
_GRANTED = "available|distributed|licen[cs]ed|provided|published|released"
_PROVISO = "(?:except where|unless) otherwise (?:indicated|noted|specified|stated)"
# Applied in order to a lower-cased sentence. The patterns mean the same in Java and Python.
_NORMALISATION = (
    (r"https?://[!-~]+", " "),
    (rf"^{_COMMENT_MARGIN}(?:copyright|©).*[,;] (?=(?:{_GRANTED}) under )", ""),
    (rf"^{_COMMENT_MARGIN}licen[cs]e:", "licensed under "),
    (r"[^a-z0-9]+", " "),
    (rf"^ ?{_PROVISO} ", ""),
    (r"^ ?spdx license identifier ", "licensed under "),
    (r"^ ?(?:copyright |c |\d{4} ).*(?=all rights reserved ?$)", ""),
    (r"^ ?neither the name of .* nor ", "neither holder nor "),
    (rf"^ ?{_SUBJECT} (?:is|are) (?:hereby )?(?:made )?", "work is "),
    (rf"^ ?(?:work is )?(?:{_GRANTED}) under (?:the terms of )?", "licensed under "),
    (rf" (?:{_PROVISO}|additional terms may apply|see (?:the )?licen[cs]e\b.*) ?$", ""),
    (r"(?:\b|(?<=gpl))v ?(?=\d)", " "),
    (
        r"(?<=\d) 0\b|\b(?:an?|the|licen[cs]e|version|international|unported|only|or later)\b",
        "",
    ),
    (" ", ""),
)
# Every wording of every known sentence has one of these, so texts without any need no closer look.
LICENCE_KEYWORDS = (
    *(
        "licen",
        "permission",
        "redistribut",
        "endorse",
        "warranty",
        "domain",
        "reserved",
    ),
    *("available", "distributed", "provided", "published", "released"),
)


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, Sequence[str]] = SENTENCES,
    rules: Sequence[LicenceRule] = RULES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Scan every whole text. Up to `max_gap` sentences may stand between two of a rule. Adds:

    - `licence`, `licence_category` and `licence_rule`, from the first rule that matches;
    - `licences`, from all that match. A rule uses up its sentences, so a licence whose text
      contains that of another is reported alone;
    - `licence_sentences`, the identifiers of the known sentences found.

    Without a match, as for a null or empty text, the first three are null. Rows are scanned each
    on its own, whatever their ids.
    """
    text = lower(coalesce("row.text", lit("")))
    rows = wrap_rows(docs).withColumn(
        "found", evaluate_once(let(text, lambda t: _identify_sentences(t, sentences)))
    )
    rows = rows.withColumn(
        "matches", evaluate_once(_matching_rules(col("found"), rules, max_gap))
    )
    first = get("matches", 0)
    outputs = {
        "licence": first["licence"],
        "licence_category": first["category"],
        "licence_rule": first["name"],
        "licences": array_distinct("matches.licence"),
        "licence_sentences": array_remove(array_distinct(flatten("found")), _UNKNOWN),
    }
    return unwrap_rows(rows, outputs)


def _identify_sentences(text: Column, sentences: Mapping[str, Sequence[str]]) -> Column:
    """For each way to read a lower-cased text, the identifier of each of its sentences."""
    wordings = {
        wording.lower(): name for name, group in sentences.items() for wording in group
    }
    known = {
        reduce(
            lambda so_far, step: re.sub(*step, so_far), _NORMALISATION, wording
        ): name
        for wording, name in wordings.items()
    }

    def identifier(sentence: Column) -> Column:
        form = reduce(
            lambda part, step: regexp_replace(part, *step), _NORMALISATION, sentence
        )
        return coalesce(
            _nested_literal(known, "map<string, string>")[form], lit(_UNKNOWN)
        )

    readings = transform(
        array(*(split(text, breaks) for breaks in _SENTENCE_BREAKS)),
        lambda reading: transform(reading, identifier),
    )
    if not all(any(cue in wording for cue in LICENCE_KEYWORDS) for wording in wordings):
        return readings
    has_cue = reduce(Column.__or__, map(text.contains, LICENCE_KEYWORDS))
    return when(has_cue, readings).otherwise(array())


def _matching_rules(
    readings: Column, rules: Sequence[LicenceRule], max_gap: int
) -> Column:
    gap = f"(?:<[^>]*>){{0,{max_gap}}}?"
    table = [
        {
            **rule._asdict(),
            "pattern": gap.join(f"<{re.escape(name)}>" for name in rule.sentences),
        }
        for rule in rules
    ]
    schema = "array<struct<name: string, licence: string, category: string, pattern: string>>"
    none = _nested_literal([], schema)

    def state(unused: Column, matches: Column) -> Column:
        return struct(unused.alias("unused"), matches.alias("matches"))

    def try_rule(before: Column, rule: Column) -> Column:
        # Blanking a match's first sentence uses it up, and spares whatever stands in its gaps.
        opening = concat(lit("(?="), rule["pattern"], lit(")<[^>]*>"))
        unused = regexp_replace(before["unused"], opening, lit(f"<{_UNKNOWN}>"))
        after = state(unused, concat(before["matches"], array(rule)))
        return when(regexp_like(before["unused"], rule["pattern"]), after).otherwise(
            before
        )

    spelled = transform(
        readings, lambda ids: format_string("<%s>", array_join(ids, "><"))
    )
    start = state(array_join(spelled, " "), none)
    matches = aggregate(_nested_literal(table, schema), start, try_rule)["matches"]
    return when(exists(flatten(readings), lambda n: n != _UNKNOWN), matches).otherwise(
        none
    )


def _nested_literal(value: object, schema: str) -> Column:
    """A nested literal. The optimizer parses it once."""
    return from_json(lit(json.dumps(value)), schema)
