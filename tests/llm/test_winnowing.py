from __future__ import annotations

import random

import pytest

from lanewise.llm.winnowing import (
    add_fingerprints,
    fingerprint,
    gram_hashes,
    jaccard_similarity,
)
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
)


def compute_expected_fingerprints(text, gram=20, window=45) -> list[tuple]:
    hashes = gram_hashes(text or "", gram).tolist()
    fingerprints = set()
    for start in range(max(len(hashes) - window + 1, bool(hashes))):
        window_hashes = hashes[start : start + window]
        fingerprints.add(
            (
                start
                + len(window_hashes)
                - 1
                - window_hashes[::-1].index(min(window_hashes)),
                min(window_hashes),
            )
        )
    return sorted(fingerprints)


def test_ngram_hash_depends_only_on_code_points():
    text = "ab🙂ab🙂ab c"
    assert gram_hashes(text, 3).tolist() == [
        gram_hashes(text[i : i + 3], 3)[0] for i in range(8)
    ]


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (2, 4), (3, 7)])
def test_selects_rightmost_minimum_hash_on_ties(spark, gram, window):
    rng = random.Random(gram)
    rows = [(n, "".join(rng.choices("ab", k=n))) for n in range(60)]
    for row in add_fingerprints(table(spark, rows), gram, window).collect():
        assert row.fingerprint == compute_expected_fingerprints(row.text, gram, window)


def test_passages_at_guarantee_threshold_share_a_fingerprint_at_same_relative_offset(
    spark,
):
    cases = [
        (
            n,
            generate_text(n, 40)[:64],
            generate_text(-n, 90)[:n],
            generate_text(n / 2, 90)[:200],
        )
        for n in range(150)
    ]
    rows = [
        (n, prefix + shared, padding + shared + padding)
        for n, shared, prefix, padding in cases
    ]
    pairs_df = spark.createDataFrame(rows, "n int, one string, other string")
    for n, left, right in pairs_df.select(
        "n", fingerprint("one"), fingerprint("other")
    ).collect():
        assert {(offset - n, gram_hash) for offset, gram_hash in left} & {
            (offset - 200, gram_hash) for offset, gram_hash in right
        }


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 3000)
    unrelated_text = generate_text(2, 3000)
    midpoint = len(text) // 2
    mixed_text = text[:midpoint] + unrelated_text[:midpoint]
    rows = [
        (text, text),
        (None, ""),
        (text, unrelated_text),
        (text, None),
        (text, mixed_text),
    ]
    pairs_df = spark.createDataFrame(rows, "one string, other string")
    similarities = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(*map(fingerprint, pairs_df.columns))
        ).collect()
    ]
    assert similarities == [1, 1, 0, 0, pytest.approx(1 / 3, abs=0.04)]


def test_edge_case_rows(odd_docs):
    result = add_fingerprints(odd_docs).collect()
    assert [row.fingerprint for row in result] == [
        compute_expected_fingerprints(text) for _, text in make_edge_case_rows()
    ]
    assert_preserves_conflicting_columns(result)


def test_empty_table(no_docs):
    assert add_fingerprints(no_docs).collect() == []
