from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import queries, substring_dedup
from lanewise.llm.arrays import Words, concat_ranges
from lanewise.llm.recompression import find_anchor_spans
from lanewise.llm.substring_dedup import remove_duplicate_substrings
from tests.crashing import losing_shuffles
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)


def compute_expected_dedup(rows, window=35) -> list[tuple]:
    """Compute (doc_id, word count, removed word count, retained words) per row by brute force."""
    tokenized_docs = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), retained_words))
    return results


def get_result_counts(rows) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in rows
    )


@settings(max_examples=200, deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([2, 3, 50]),
    st.sampled_from([1, 8, 35]),
)
def test_equal_windows_have_equal_anchors_regardless_of_context(
    rng, vocab_size, window
):
    def random_words(count):
        return [str(rng.randrange(vocab_size)) for _ in range(count)]

    passage = random_words(window + 20)
    words = (
        random_words(rng.randrange(9))
        + passage
        + random_words(rng.randrange(9))
        + passage
        + random_words(3)
    )
    spans = find_anchor_spans(Words(pa.array([" ".join(words)])), window)
    starts = concat_ranges(spans.start, spans.n_windows)
    assert starts.tolist() == list(range(len(words) - window + 1))
    anchors = {}
    for start, anchor in zip(starts, spans.anchor.repeat(spans.n_windows)):
        assert (
            anchors.setdefault(tuple(words[start : start + window]), anchor) == anchor
        )


def test_anchor_spans_cover_multiple_windows():
    assert (
        len(find_anchor_spans(Words(pa.array([generate_text(1, 20_000)])), 35).start)
        < 20_000 / 7
    )


@pytest.mark.parametrize(
    ("window", "n_kinds"), [(35, 2), (35, 400), (12, 2), (1, 9000)]
)
def test_dedup_of_repeated_passages_runs_and_cycles_matches_brute_force(
    spark, window, n_kinds
):
    rng = random.Random(window + n_kinds)

    def random_words(count):
        return [f"w{rng.randrange(n_kinds)}" for _ in range(count)]

    passages = [random_words(rng.randint(window, 4 * window)) for _ in range(25)]

    def random_fragment():
        passage = rng.choice(passages)
        cycle = random_words(rng.randint(1, 5)) * rng.randint(1, window + 2)
        excerpt = passage[rng.randrange(window) :][
            : rng.randint(window - 1, 4 * window)
        ]
        return rng.choice([random_words(rng.randrange(50)), excerpt, cycle])

    rows = [
        (n, " ".join(w for _ in range(n % 6) for w in random_fragment()))
        for n in range(240)
    ]
    result = remove_duplicate_substrings(table(spark, rows), window).collect()
    assert get_result_counts(result) == Counter(compute_expected_dedup(rows, window))


def test_dedup_of_passage_in_every_document_recovers_from_shuffle_loss(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "STRETCHES_PER_LOT", 50)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {generate_text('banner', 40)} {generate_text(n % 200, 40)}",
        )
        for n in range(300)
    ]
    with losing_shuffles(spark, times=12):
        result = remove_duplicate_substrings(
            table(spark, rows).repartition(5)
        ).collect()
    assert get_result_counts(result) == Counter(compute_expected_dedup(rows))


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(1, " keep\ta b c\n\nthis  too\n"), (2, "a\nb  c"), (3, "a b"), (4, "c x")]
    result = {
        row.doc_id: row
        for row in remove_duplicate_substrings(table(spark, rows), window=3).collect()
    }
    assert [result[n].text for n in (1, 2, 3, 4)] == [
        " keep\tthis  too\n",
        "",
        "a b",
        "c x",
    ]
    assert [result[n].removed_spans for n in (1, 2, 3)] == [[(1, 3)], [(0, 3)], []]


def test_edge_case_rows(odd_docs):
    result = remove_duplicate_substrings(odd_docs).collect()
    assert get_result_counts(result) == Counter(
        compute_expected_dedup(make_edge_case_rows())
    )
    assert sum(row.text is None for row in result) == 2
    assert_preserves_conflicting_columns(result)


def test_heavily_duplicated_row_is_emptied_without_affecting_other_rows(spark):
    docs_df = table(
        spark,
        [(1, generate_text("hot", 80))] * 30_000 + [(2, generate_text("clean", 80))],
    )
    counts_df = (
        remove_duplicate_substrings(docs_df).groupBy("doc_id", "n_removed").count()
    )
    assert set(counts_df.collect()) == {(1, 80, 30_000), (2, 0, 1)}


def test_empty_table(no_docs):
    assert remove_duplicate_substrings(no_docs).collect() == []


def test_repeated_passages_report_matches_brute_force(spark, samples, documents):
    expected = {
        (*id_and_counts, hashlib.sha256(" ".join(retained_words).encode()).hexdigest())
        for *id_and_counts, retained_words in compute_expected_dedup(
            documents.select("doc_id", "text").collect()
        )
    }
    assert set(queries.repeated_passages(spark, samples).collect()) == expected
