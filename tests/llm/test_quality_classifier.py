from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lanewise.llm import queries
from lanewise.llm.corpus import read_labels, document_host_and_path
from lanewise.llm.quality_classifier import score_quality, parse_host_and_path
from lanewise.llm.quality_model import fit_quality_model
from tests.llm.corpora import assert_preserves_conflicting_columns, make_edge_case_rows


class StubClassifier:
    """A stub classifier that casts the text to a number and uses it as the evidence score."""

    prior_logit = 0.0

    def evidence(self, text_col):
        return col(text_col).cast("double")


def scores(spark, rows):
    docs_df = spark.createDataFrame(rows, "host string, path string, text string")
    return score_quality(docs_df, StubClassifier(), col("host"), col("path")).collect()


def make_site_documents(host, path, n_good, n_bad):
    """Return documents with strong positive or negative evidence, plus one neutral document."""
    return [(host, path, text) for text in ["30"] * n_good + ["-30"] * n_bad + ["0"]]


def test_neutral_document_falls_back_to_path_then_host_then_corpus_prior(spark):
    rows = scores(
        spark,
        [
            *make_site_documents("good", "news", 190, 10),
            *make_site_documents("good", "books", 95, 5),
            *make_site_documents("good", "forum", 5, 45),
            *make_site_documents("good", "new", 0, 0),
            *make_site_documents("spam", "a", 5, 95),
            *make_site_documents("spam", "new", 0, 0),
            *make_site_documents("sparse", "a", 0, 1),
            *make_site_documents("unknown", "a", 0, 0),
        ],
    )
    neutral_scores = {
        (row.host, row.path): row.quality for row in rows if row.text == "0"
    }
    assert neutral_scores["unknown", "a"] == pytest.approx(299 / 459, abs=0.01)
    assert neutral_scores["good", "news"] == pytest.approx(0.95, abs=0.01)
    assert neutral_scores["good", "forum"] < 0.2 and neutral_scores["good", "new"] > 0.8
    assert (
        neutral_scores["spam", "new"]
        < 0.1
        < neutral_scores["sparse", "a"]
        < neutral_scores["unknown", "a"]
    )
    assert all(row.kept == (row.text == "30") for row in rows if row.text != "0")


def test_shrinkage_estimates_have_lower_mse_than_raw_or_pooled_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(4, 2, 400)
    n_good = rng.binomial(5, true_rates)
    rows = [
        row
        for host, n in enumerate(n_good)
        for row in make_site_documents(str(host), "/", n, 5 - n)
    ]
    shrunk_rates = {
        int(row.host): row.host_quality
        for row in scores(spark, rows)
        if row.text == "0"
    }
    estimates = (
        np.array([shrunk_rates[host] for host in range(400)]),
        n_good / 5,
        n_good.mean() / 5,
    )
    errors = [np.mean((estimate - true_rates) ** 2) for estimate in estimates]
    assert errors[0] < 0.7 * min(errors[1:])


def test_classifies_held_out_documents_accurately(spark, samples, documents):
    labels_df = read_labels(spark, samples)
    model = fit_quality_model(
        documents, labels_df.filter("doc_id % 2 = 0"), max_labelled=150
    )
    scored_df = score_quality(documents, model, *document_host_and_path()).select(
        "doc_id", "kept"
    )
    held_out = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").collect()
    for quality in (0, 1):
        assert (
            np.mean([row.kept == quality for row in held_out if row.quality == quality])
            > 0.95
        )


def test_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (100, 1),
        (100, 1),
        (101, 1),
        (101, 0),
        (10, 0),
        (0, 0),
        (3, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        odd_docs, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    result = score_quality(odd_docs, model, col("doc_id") % 3, lit(None)).collect()
    assert len(result) == len(make_edge_case_rows())
    assert all(math.isfinite(row.evidence) and 0 <= row.quality <= 1 for row in result)
    assert len({row.evidence for row in result if not row.text}) == 1
    assert_preserves_conflicting_columns(result)


def test_keeps_all_documents_when_a_label_class_is_missing(spark, odd_docs, no_docs):
    labels_df = spark.createDataFrame([(100, 0)], "doc_id bigint, quality int")
    for docs_df, n_rows in ((odd_docs, len(make_edge_case_rows())), (no_docs, 0)):
        scored_df = score_quality(
            docs_df, fit_quality_model(docs_df, labels_df), lit("a"), lit("b")
        )
        assert [row.kept for row in scored_df.collect()] == [True] * n_rows


def test_parses_host_and_path_from_urls(spark):
    urls = [
        "https://WWW.Example.org/en/a/1?x=2",
        "http://example.org/top",
        "not a url",
        None,
    ]
    parsed_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        *parse_host_and_path("url")
    )
    assert parsed_df.collect() == [
        ("example.org", "/en/"),
        ("example.org", ""),
        *[(None, None)] * 2,
    ]


def test_report_scores_every_document(spark, samples, documents):
    report_df = queries.quality_scores(spark, samples)
    assert sorted(report_df.select("doc_id").collect()) == sorted(
        documents.select("doc_id").collect()
    )
