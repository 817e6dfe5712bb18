"""DataFrame utilities shared by the corpus operators.

Operators temporarily pack the input columns into a `row` struct to avoid name collisions with
their own intermediate columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    struct,
    transform,
    xxhash64,
)

DOCUMENT_KEY = ["doc", "version"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def wrap_rows(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"))


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Like `wrap_rows`, but add a non-null `DOCUMENT_KEY` that distinguishes texts sharing an ID."""
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), F.hash("text")).alias("doc"),
        xxhash64("doc_id", "text").alias("version"),
        struct("*").alias("row"),
    )


def unwrap_rows(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Unpack the `row` struct and add `outputs`, replacing input columns of the same name."""
    columns = {
        name.lower() if name.lower() in outputs else name: col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(value.alias(name) for name, value in {**columns, **outputs}.items())
    )


def get_struct_fields(df: DataFrame, struct_col: str) -> dict[str, Column]:
    return {
        name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names
    }


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even with repeated or nested references."""
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Prevent the optimizer from inlining `value` into each filter and projection that uses it."""
    return explode(array(value))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of each step's shuffle files once its result is stored."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
