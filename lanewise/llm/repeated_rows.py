"""Prevent partition skew from rows with a duplicate id, or a duplicate id and text.

Shuffling by id distributes a corpus evenly only if the ids are unique. These helpers check
uniqueness from the ids alone and handle the duplicate rows separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from lanewise.llm.frames import DOCUMENT_KEY
from lanewise.operators.ordering import add_row_numbers
from lanewise.operators.skew import lookup_join
from lanewise.scratch import materialize, materialize_counting


def split_unique_and_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `wrap_rows_with_key` output into rows with a unique `DOCUMENT_KEY` and all others."""
    if _find_duplicate_values(rows.select("row.doc_id"), "doc_id").isEmpty():
        return rows, rows.limit(0)
    rows = rows.withColumn("key", concat_ws(":", *DOCUMENT_KEY))
    duplicate_keys = materialize(_find_duplicate_values(rows, "key"))
    unique, duplicates = (
        lookup_join(rows, duplicate_keys, "key", how) for how in ("anti", "semi")
    )
    return unique.drop("key"), duplicates.drop("key")


def with_unique_ids(rows: DataFrame, id_hash: Column, tie_breaker: Column) -> DataFrame:
    """Add `ticket`, a unique numeric surrogate key.

    The key is normally 63 bits of `id_hash`. Rows that would collide, such as those with a
    duplicate or null id, are instead numbered in blocks from -1 downward, ordered by `tie_breaker`.
    """
    rows = rows.withColumn("ticket", shiftrightunsigned(id_hash, 1))
    duplicate_keys, n_duplicate_keys = materialize_counting(
        _find_duplicate_values(rows, "ticket")
    )
    if not n_duplicate_keys:
        return rows
    collisions = lookup_join(rows, duplicate_keys, "ticket", "semi")
    # Materialize so that identical rows keep their serial numbers across task retries.
    collisions = materialize(
        collisions.withColumn("serial", monotonically_increasing_id())
    )
    numbered = add_row_numbers(
        collisions, [], ["ticket", tie_breaker, "serial"], "number"
    )
    rekeyed = numbered.withColumn("ticket", -col("number")).select(*rows.columns)
    return lookup_join(rows, duplicate_keys, "ticket", "anti").unionByName(rekeyed)


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).count().filter("count > 1").select(column)
