from __future__ import annotations

import random
from collections import Counter

from lanewise.llm import queries
from lanewise.llm.corpus import read_labels
from lanewise.llm.quality_rules import apply_rules
from tests.comparing import plan_of
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def measures(row) -> tuple:
    return tuple(row[name] for name in METRIC_COLUMNS)


def test_metrics_for_repetitive_texts_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(["a", "b#", "🙂", " ", " ", "\n"], k=n)))
        for n in range(400)
    ]
    for row in apply_rules(table(spark, rows)).collect():
        assert measures(row) == compute_expected_metrics(row.text)


def test_removes_low_quality_lines_and_preserves_layout(spark):
    first = generate_text(1, 29)
    second = generate_text(2, 29)
    policy_mention = f"{generate_text(3, 25)} It has no privacy policy."
    lines = [
        "Home | News | Sport | Weather",
        "« Next page »",
        first,
        "",
        "This site uses cookies.",
        "BUY!! NOW!! CHEAP$$$ deal.",
        "a line that never ends a sentence",
        second,
        "",
        first,
        policy_mention,
    ]
    (row,) = apply_rules(table(spark, [(1, "\n".join(lines))])).collect()
    assert row.clean_text == "\n".join([first, "", second, "", policy_mention])
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 2, 2)
    assert row.kept


def test_rejects_document_when_too_much_text_is_removed(spark):
    menu = " | ".join(split_words(generate_text("menu", 40)))
    rows = [
        (1, f"{menu}\n{generate_text(1, 200)}"),
        (2, f"{menu}\n{generate_text(2, 55)}"),
    ]
    flags = [
        (row.base_failed, row.kept) for row in apply_rules(table(spark, rows)).collect()
    ]
    assert flags == [(False, True), (False, False)]


def test_edge_case_rows(odd_docs):
    result = apply_rules(odd_docs).collect()
    assert list(map(measures, result)) == [
        compute_expected_metrics(text) for _, text in make_edge_case_rows()
    ]
    assert all(row.kept == (row.n_words >= 50) for row in result)
    assert all(row.clean_text == row.text for row in result if row.kept)
    assert_preserves_conflicting_columns(result)


def test_empty_table(no_docs):
    assert apply_rules(no_docs).collect() == []


def test_report_matches_labels_without_shuffle_or_python_udfs(
    spark, samples, documents
):
    report_df = queries.rule_verdicts(spark, samples)
    assert "Exchange" not in plan_of(report_df) and "Python" not in plan_of(report_df)
    texts = dict(documents.select("doc_id", "text").collect())
    assert all(
        measures(row) == compute_expected_metrics(texts[row.doc_id])
        for row in report_df.collect()
    )
    labelled_rows = (
        report_df.filter("NOT base_failed")
        .join(read_labels(spark, samples), "doc_id")
        .collect()
    )
    assert sum(row.kept != row.quality for row in labelled_rows) <= 0.01 * len(
        labelled_rows
    )
