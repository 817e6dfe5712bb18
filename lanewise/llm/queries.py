"""Queries that run each corpus operator on a data directory's `documents` and return digests.

The digests allow two runs or two systems to be compared without transferring the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from lanewise.llm import bpe, packing
from lanewise.llm.chunks import tokenizer_file
from lanewise.llm.corpus import read_documents, read_labels, document_host_and_path
from lanewise.llm.jaccard_join import JaccardJoin
from lanewise.llm.licences import scan_licences
from lanewise.llm.quality_classifier import score_quality
from lanewise.llm.quality_model import fit_quality_model
from lanewise.llm.quality_rules import apply_rules
from lanewise.llm.sharding import write_shards
from lanewise.llm.substring_dedup import remove_duplicate_substrings
from lanewise.llm.token_counts import count_tokens
from lanewise.scratch import scratch_folder

N_SHARDS = 40
RECORD_OVERHEAD = 16
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 35-word passage duplicated in the corpus."""
    docs = remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized = trim(regexp_replace(_text(), r"\s{2,}|[\x09-\x0D]", " "))
    return docs.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, line-cleaning statistics and `kept` flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return apply_rules(docs).drop("text", "clean_text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    pieces = packing.tokenize_into_pieces(
        read_documents(spark, data_dir), tokenizer_file(PACKING_TOKENIZER)
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares, with the matching sentences."""
    return scan_licences(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def shard_listing(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write 40 shuffled shards of equal row counts, then read them back and list their contents."""
    path = output_path or f"{scratch_folder(spark)}/shards"
    return write_shards(read_documents(spark, data_dir), path, N_SHARDS).select(
        "doc_id",
        (_n_bytes() + RECORD_OVERHEAD).alias("size"),
        crc32(_text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        # Balancing by row count gives no control over where a row moves if a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    docs = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > packing.SEQUENCE_LENGTH).alias("over_limit")
    return docs.select("doc_id", _n_bytes().alias("n_bytes"), "n_tokens", over_limit)


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes that they decode to."""
    return bpe.round_trip(
        read_documents(spark, data_dir), tokenizer_file(ENCODING_RANKS)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good from its text, source and language."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_labels(spark, data_dir))
    return score_quality(docs, model, *document_host_and_path()).drop("text", "n_chars")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(
        read_documents(spark, data_dir), width=3, threshold=0.9
    ).components()


def _text() -> Column:
    return coalesce("text", lit(""))


def _n_bytes() -> Column:
    return octet_length(_text()).cast("bigint")
