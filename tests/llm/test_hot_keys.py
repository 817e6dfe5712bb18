"""Data skew tests where one ID or one duplicated row dominates the corpus. All text is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from lanewise.llm import packing
from lanewise.llm.jaccard_join import JaccardJoin
from lanewise.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import generate_text, table

N_COPIES = 20_000
HOT_TEXT = generate_text("hot", 120)


@pytest.fixture(params=[7, None])
def copies(spark, request) -> DataFrame:
    """Return `N_COPIES` identical rows spread across eight partitions."""
    columns = lit(request.param).cast("bigint"), lit(HOT_TEXT)
    return spark.range(0, N_COPIES, 1, 8).select(*columns).toDF("doc_id", "text")


def collect_with_partition_id(df: DataFrame, *columns: str) -> list:
    return df.select(*columns, spark_partition_id().alias("task")).collect()


def get_max_partition_size(rows: list) -> int:
    return max(Counter(row.task for row in rows).values())


def test_substring_dedup_handles_texts_sharing_an_id_independently(spark):
    words_df = spark.range(400_000).selectExpr("id", "md5(string(id)) AS text")
    hot_key_df = words_df.selectExpr("1L AS doc_id", "text")
    duplicates_df = words_df.filter("id % 2 = 0").selectExpr("id + 2 AS doc_id", "text")
    deduped_df = remove_duplicate_substrings(
        hot_key_df.union(duplicates_df), window=1
    ).filter("doc_id = 1")
    assert dict(deduped_df.groupBy("n_removed").count().collect()) == {
        0: 200_000,
        1: 200_000,
    }


def test_substring_dedup_spreads_duplicate_rows_across_partitions(
    spark, copies, many_partitions
):
    excerpt = " ".join(HOT_TEXT.split()[10:50])
    other_df = table(
        spark,
        [(8, f"{generate_text('before', 30)} {excerpt} {generate_text('after', 30)}")],
    )
    rows = collect_with_partition_id(
        remove_duplicate_substrings(copies.union(other_df)), "n_words", "n_removed"
    )
    assert Counter(row[:2] for row in rows) == {(120, 120): N_COPIES, (100, 40): 1}
    assert get_max_partition_size(rows) < N_COPIES / 3


def test_jaccard_join_collapses_duplicate_rows_before_comparing(spark, copies):
    other_df = table(
        spark, [(3, f"{HOT_TEXT} Updated."), (9, generate_text("other", 120))]
    )
    join = JaccardJoin(copies.union(other_df))
    assert join.pairs().count() == 1
    assert sorted(row.doc_id for row in join.survivors().collect()) == [3, 9]


def test_packing_spreads_identical_pieces_across_partitions(copies, many_partitions):
    pieces_df = copies.selectExpr("doc_id", "0 AS piece", "512L AS length")
    packed_rows = collect_with_partition_id(
        packing.pack(pieces_df), "sequence_id", "offset"
    )
    assert sorted(row[:2] for row in packed_rows) == [
        (n // 4, n % 4 * 512) for n in range(N_COPIES)
    ]
    assert get_max_partition_size(packed_rows) < N_COPIES / 3
