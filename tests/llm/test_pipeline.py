from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lanewise.llm.chunks import tokenizer_file
from lanewise.llm.corpus import DOCUMENT_COLUMNS
from lanewise.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make_documents_df(spark, rows):
    return spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 60 + 9 * n) for n in range(30)}
    uppercase_texts = {n: generate_text(n, 90).upper() for n in range(30, 42)}
    passage = generate_text("passage", 55)
    dirty_texts = {
        50: "Too short.",
        51: f"Home | News | Sport\n{generate_text(51, 80)}",
        52: clean_texts[20],
        53: f"{clean_texts[21]} Updated.",
        54: f"{passage}\n{generate_text(54, 100)}",
        55: f"{passage}\n{generate_text(55, 100)}",
    }
    docs_df = make_documents_df(
        spark, {**clean_texts, **uppercase_texts, **dirty_texts}.items()
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n in clean_texts)) for n in range(0, 42, 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", f"{tmp_path}/sequences"], spark
    )
    decode = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER))).decode
    decoded_texts = {
        doc_id: decode(token_ids[:-1].tolist())
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    }
    assert decoded_texts == {
        **clean_texts,
        51: generate_text(51, 80),
        54: generate_text(54, 100),
        55: generate_text(55, 100),
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_tables(
    spark, samples, name, side_by_side
):
    def check_stage(name):
        stage = dict(corpus_pipeline.STAGES)[name]
        result_df = stage(
            spark,
            with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
            samples,
        )
        assert {-5, 101, None} <= {row.doc_id for row in result_df.collect()}
        if name != "best_fit_packing":
            assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        assert stage(spark, make_documents_df(spark, []), samples).collect() == []

    side_by_side(check_stage)
