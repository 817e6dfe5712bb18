from __future__ import annotations

import textwrap

from lanewise.llm import queries
from lanewise.llm.licence_rules import RULES, SENTENCES, LicenceRule
from lanewise.llm.licences import LICENCE_KEYWORDS, scan_licences
from tests.comparing import plan_of
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def scan_texts(spark, texts, **options):
    return scan_licences(table(spark, enumerate(texts)), **options).collect()


def make_licence_header(*names: str) -> str:
    """Build a line-wrapped comment from a dummy copyright line and the named sentences."""
    paragraphs = "\n\n".join(textwrap.fill(SENTENCES[name][0], 60) for name in names)
    return textwrap.indent(
        f"Copyright (c) 2020 Example Ltd\n{paragraphs}", " * ", lambda _: True
    )


def test_each_rule_matches_only_its_own_header(spark):
    rows = scan_texts(
        spark,
        [
            f"{generate_text(1, 20)}\n{make_licence_header(*rule.sentences)}\n\ncode()"
            for rule in RULES
        ],
    )
    assert [(row.licence_rule, row.licences) for row in rows] == [
        (rule.name, [rule.licence]) for rule in RULES
    ]


def test_detects_common_notice_variants(spark):
    notices = {
        **NOTICES,
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "DISTRIBUTED UNDER THE TERMS OF THE GPLv3": "GPL-3.0",
        "Some words first. This page is available under a Creative Commons "
        "Attribution-ShareAlike 4.0 International licence. And more.": "CC-BY-SA-4.0",
        "© 2021 Example Ltd, all rights reserved": "LicenseRef-All-Rights-Reserved",
        "This work is not licensed under the MIT License.": None,
        "She asked whether it was released under the MIT License.": None,
        "Licensed under the Apache License, Version 1.1.": None,
    }
    rows = scan_texts(
        spark,
        [
            f"menu | without | stop\n{notice}\n{generate_text(1, 5)}"
            for notice in notices
        ],
    )
    assert [row.licence for row in rows] == list(notices.values())


def test_detects_notices_embedded_in_site_boilerplate(spark):
    notices = {
        "Except where otherwise noted, content on this site is licensed under a Creative Commons "
        "Attribution 4.0 International license.": "CC-BY-4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; "
        "additional terms may apply.": "CC-BY-SA-4.0",
        "All pages are made available under CC BY-ND 3.0 unless otherwise stated.": "CC-BY-ND-3.0",
        "This project is licensed under the MIT License - see the LICENSE file.": "MIT",
        "The source code is hereby released under the ISC licence.": "ISC",
        "Copyright 2021 Example Ltd, licensed under the Apache License 2.0": "Apache-2.0",
        "License: BSD-3-Clause": "BSD-3-Clause",
        "No content on this site is licensed under the MIT License.": None,
        "Copyright 2021 Example Ltd, not licensed under the MIT License.": None,
        "Licensed under the MIT License, except for commercial use.": None,
    }
    assert [row.licence for row in scan_texts(spark, notices)] == list(notices.values())


def test_rule_requires_sentences_in_order_and_within_max_gap(spark):
    grant, condition = (SENTENCES[name][0] for name in ("mit-grant", "mit-condition"))
    texts = [
        f"{grant}\nOne. Two. {condition}",
        f"{grant}\nOne. Two. Three. {condition}",
        f"{condition} {grant}",
    ]
    assert [row.licence for row in scan_texts(spark, texts)] == ["MIT", None, None]


def test_first_matching_rule_takes_precedence_and_all_matches_are_listed(spark):
    (row,) = scan_texts(spark, [" ".join(NOTICES)])
    assert (row.licence, row.licence_category) == ("CC-BY-NC-4.0", "restricted")
    assert set(row.licences) == set(NOTICES.values())


def test_supports_custom_rules(spark):
    options = {
        "sentences": {"ask": ["Ask us first."]},
        "rules": [LicenceRule("own", "Own", "odd", ("ask",))],
    }
    assert scan_texts(spark, ["Hello. ASK US, FIRST!"], **options)[0].licence == "Own"


def test_keywords_cover_all_sentence_variants():
    variants = [variant.lower() for group in SENTENCES.values() for variant in group]
    assert all(
        any(keyword in variant for keyword in LICENCE_KEYWORDS) for variant in variants
    )


def test_edge_case_rows_and_notice_at_end_of_long_text(spark, odd_docs):
    result = scan_licences(odd_docs).collect()
    assert [(row.licence, row.licences) for row in result] == [(None, [])] * len(
        make_edge_case_rows()
    )
    assert_preserves_conflicting_columns(result)
    prefixes = [text for _, text in make_edge_case_rows()] + ["." * 300_000]
    texts = [f"{text}\nReleased under the MIT License." for text in prefixes]
    assert {row.licence for row in scan_texts(spark, texts)} == {"MIT"}


def test_empty_table(no_docs):
    assert scan_licences(no_docs).collect() == []


def test_report_detects_all_notices_without_shuffle_or_python_udfs(
    spark, samples, documents
):
    report_df = queries.declared_licences(spark, samples)
    assert "Exchange" not in plan_of(report_df) and "Python" not in plan_of(report_df)
    expected = {
        row.doc_id: {NOTICES[line] for line in row.text.split("\n") if line in NOTICES}
        for row in documents.collect()
    }
    assert {row.doc_id: set(row.licences) for row in report_df.collect()} == expected
