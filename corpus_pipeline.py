"""Pipeline that converts raw documents into packed training sequences.

Each stage takes (`spark`, `docs`, `sf_dir`), where `sf_dir` is the data directory. Its output is
written to Parquet and read back as the next stage's `docs`, so losing an executor recomputes at
most part of one stage. All stages except the last return only the `documents` columns.
Empty input produces empty output. Rows with null or duplicate ids get no special handling.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from lanewise.llm import packing
from lanewise.llm.chunks import tokenizer_file
from lanewise.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_documents,
    read_labels,
    document_host_and_path,
)
from lanewise.llm.jaccard_join import JaccardJoin
from lanewise.llm.quality_classifier import score_quality
from lanewise.llm.quality_model import fit_quality_model
from lanewise.llm.quality_rules import apply_rules
from lanewise.llm.queries import PACKING_TOKENIZER
from lanewise.llm.substring_dedup import remove_duplicate_substrings
from lanewise.scratch import scratch_scope
from lanewise.session import build_session


def clean_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are null, short or mostly boilerplate."""
    filtered = apply_rules(docs.select(*DOCUMENT_COLUMNS)).filter("kept")
    return _as_documents(filtered.withColumn("text", col("clean_text")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely to be low quality than high. Null text is scored as empty.

    The classifier is trained on the labelled raw documents because rule-based filtering leaves few
    negative examples. Site priors are computed from `docs`.
    """
    model = fit_quality_model(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    scored = score_quality(
        docs.select(*DOCUMENT_COLUMNS), model, *document_host_and_path()
    )
    return scored.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of five-word shingles, keeping the lowest id per cluster.

    Documents with blank text are retained.
    """
    return JaccardJoin(docs.select(*DOCUMENT_COLUMNS)).survivors()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 35-word passages and drop documents that become empty as a result."""
    deduplicated = remove_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS).drop("n_chars")
    )
    return _as_documents(deduplicated.filter("n_removed = 0 OR n_removed < n_words"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token `ids` and position in a training sequence."""
    return packing.pack(
        packing.tokenize_into_pieces(docs, tokenizer_file(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_rules", clean_by_rules),
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as persist_result:
            docs = persist_result(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, as Parquet"
    )
    args = parser.parse_args(argv)
    pieces = run(spark or build_session("corpus pipeline"), args.data)
    packing.assemble_sequences(pieces).write.parquet(args.output)


def _as_documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()
