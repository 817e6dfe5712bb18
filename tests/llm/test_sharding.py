from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, sequence, transform, xxhash64

from lanewise.llm import queries
from lanewise.llm.sharding import assign_shards, fisher_yates, write_shards
from tests.comparing import plan_of
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_edge_case_rows,
    table,
)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    counts = [sizes[shard] for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    expected = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def make_duplicate_documents(spark, n_docs):
    return spark.range(n_docs).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )


def test_fisher_yates_matches_reference_implementation(spark):
    swap_indices_col = transform(
        sequence(lit(0), lit(49)), lambda i: pmod(xxhash64(lit(7), i), i + 1)
    )
    actual, swap_indices = (
        spark.range(1).select(fisher_yates(lit(50), lit(7)), swap_indices_col).first()
    )
    expected = list(range(50))
    for i, j in enumerate(swap_indices):
        expected[i], expected[j] = expected[j], expected[i]
    assert actual == expected


def test_permutations_are_approximately_uniform(spark):
    permutation_counts = (
        spark.range(24_000).groupBy(fisher_yates(lit(4), col("id"))).count().collect()
    )
    assert len(permutation_counts) == 24 and all(
        850 < count < 1150 for _, count in permutation_counts
    )


def test_order_is_randomized_and_depends_only_on_seed(spark):
    def get_doc_order(docs_df, seed):
        rows = assign_shards(
            docs_df, 7, seed, bucket_rows=50, buckets_per_file=4
        ).collect()
        assert_shards_balanced_and_contiguous(rows, 7)
        return [
            row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        ]

    baseline = get_doc_order(make_duplicate_documents(spark, 3000), seed=1)
    assert (
        get_doc_order(make_duplicate_documents(spark, 3000).repartition(3), seed=1)
        == baseline
    )
    for other in (
        range(3000),
        np.roll(baseline, 1),
        get_doc_order(make_duplicate_documents(spark, 3000), seed=2),
    ):
        assert abs(np.corrcoef(baseline, other)[0, 1]) < 0.07


def test_each_file_contains_consecutive_slots(spark, output):
    write_shards(
        make_duplicate_documents(spark, 2000),
        output,
        3,
        bucket_rows=50,
        buckets_per_file=10,
    )
    files = list(Path(output).glob("shard=*/*.parquet"))
    assert len(files) <= 4 + 2
    for file in files:
        assert (np.diff(pq.ParquetFile(file).read()["slot"].to_numpy()) == 1).all()


def test_assigns_every_row_when_all_rows_are_identical(spark):
    rows = assign_shards(table(spark, [(1, "same")] * 300), 4, bucket_rows=2).collect()
    assert len(rows) == 300
    assert_shards_balanced_and_contiguous(rows, 4)


@pytest.mark.parametrize("hot_id", [7, None])
def test_heavily_duplicated_row_is_spread_evenly_across_shards(
    spark, many_partitions, hot_id
):
    docs_df = make_duplicate_documents(spark, 2000).union(
        table(spark, [(hot_id, "hot")] * 1000)
    )
    rows = assign_shards(docs_df, 10, bucket_rows=50).collect()
    assert Counter(row[:2] for row in rows) == Counter(docs_df.collect())
    assert_shards_balanced_and_contiguous(rows, 10)
    hot_row_counts = Counter(row.shard for row in rows if row.text == "hot")
    assert all(65 < hot_row_counts[shard] < 135 for shard in range(10))
    assert set(
        assign_shards(docs_df.repartition(3), 10, bucket_rows=50).collect()
    ) == set(rows)


def test_edge_case_rows_with_more_shards_than_rows(odd_docs):
    sharded_df = assign_shards(odd_docs.withColumn("SHARD", lit("stale")), 40)
    rows = sharded_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    assert_shards_balanced_and_contiguous(rows, 40)
    assert_preserves_conflicting_columns(rows)
    assert "Python" not in plan_of(sharded_df).replace("applySchemaToPythonRDD", "")


def test_empty_table(no_docs, output):
    assert write_shards(no_docs, output, 4).collect() == []


def test_shard_listing_includes_every_document(spark, samples, documents):
    listing = queries.shard_listing(spark, samples).collect()
    assert_shards_balanced_and_contiguous(listing, 40)
    expected_sizes = {
        (row.doc_id, len(row.text.encode()) + 16) for row in documents.collect()
    }
    assert {(row.doc_id, row.size) for row in listing} == expected_sizes
