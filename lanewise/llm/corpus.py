"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*DOCUMENT_COLUMNS)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def document_host_and_path() -> tuple[Column, Column]:
    """Return `source` and `lang` as substitutes for host and path, since documents have no URL."""
    return col("source"), col("lang")
