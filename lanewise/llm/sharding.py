"""Shuffle a corpus into shards with a two-pass external shuffle, using only built-in functions.

The first pass assigns rows to buckets by a seeded hash. The second applies a Fisher-Yates shuffle
to each bucket. Concatenating the buckets gives a uniformly random permutation of the corpus, which
is split into equal-length shards. A row with a unique id crosses the network once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from lanewise.llm.frames import let, evaluate_once, unwrap_rows, wrap_rows
from lanewise.llm.repeated_rows import with_unique_ids
from lanewise.operators.ordering import add_running_totals
from lanewise.scratch import materialize

BUCKET_ROWS = 512
BUCKETS_PER_FILE = 16


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
    buckets_per_file: int = BUCKETS_PER_FILE,
) -> DataFrame:
    """Add each row's `shard` and `slot`, its gapless zero-based position within the shard.

    Shard row counts differ by at most one. The order depends on the ids, texts and arguments, not
    on the cluster or the input order. Buckets hold about `bucket_rows` rows, which should fit in a
    task's memory; larger buckets spill. Rows with null ids or texts are also assigned. Any number
    of rows may share a text, an id or both, and they are distributed like all other rows.
    """
    if min(n_shards, bucket_rows, buckets_per_file) < 1:
        raise ValueError("the numbers of shards, rows and buckets must be positive")
    n_rows = docs.count()
    n_buckets = max(1, math.ceil(n_rows / bucket_rows))
    n_files = math.ceil(n_buckets / buckets_per_file)
    bucket = pmod(xxhash64(lit(seed), "ticket"), lit(n_buckets))
    rows = with_unique_ids(
        wrap_rows(docs), xxhash64("row.doc_id"), xxhash64("row.text")
    )
    rows = rows.withColumn("bucket", bucket)

    # Build permutations from the surrogate keys alone, so full rows are sorted only on write.
    permutations = _build_bucket_permutations(rows.drop("row"), n_files, seed)
    assigned = rows.repartition(n_files, "bucket").join(
        permutations.hint("shuffle_hash"), "bucket"
    )
    position = expr("first + places[int(array_position(tickets, ticket)) - 1]")
    assigned = assigned.select("row", position.alias("position"))

    shard = expr(f"position * {n_shards} div {max(n_rows, 1)}")
    assigned = assigned.withColumn("shard", shard)
    slot = expr(f"position - (shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return unwrap_rows(assigned, {"shard": col("shard").cast("int"), "slot": slot})


def write_shards(
    docs: DataFrame, path: str, n_shards: int, seed: int = 0, **bucket_options: int
) -> DataFrame:
    """Write `assign_shards` output to a new Parquet table partitioned by shard, and read it back.

    Each file holds a contiguous, sorted range of its shard's slots.
    """
    sharded = assign_shards(docs, n_shards, seed, **bucket_options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(n: Column, seed: Column) -> Column:
    """Randomly permute 0 to `n` - 1 with the inside-out Fisher-Yates shuffle. Requires `n` >= 1."""

    def insert_randomly(acc: Column, i: Column) -> Column:
        def swap_with(pos: Column) -> Column:
            before = F.slice(acc, 1, pos)
            after = F.slice(acc, pos + 2, i)
            return concat(before, array(i), after, F.slice(acc, pos + 1, 1))

        return let(pmod(xxhash64(seed, i), i + 1).cast("int"), swap_with)

    indices = sequence(lit(0), n.cast("int") - 1)
    return aggregate(indices, array().cast("array<int>"), insert_randomly)


def _build_bucket_permutations(
    row_keys: DataFrame, n_files: int, seed: int
) -> DataFrame:
    """Return each bucket's global offset (`first`), keys (`tickets`) and permutation (`places`)."""
    sorted_keys = sort_array(collect_list("ticket")).alias("tickets")
    buckets = materialize(row_keys.groupBy("bucket").agg(sorted_keys))
    # Keep buckets that `repartition` sends to the same task adjacent, so the task writes one file.
    buckets = buckets.withColumn("file", pmod(F.hash("bucket"), lit(n_files)))
    size = F.size("tickets")
    end_offsets = add_running_totals(buckets, [], ["file", "bucket"], {"end": size})
    permutation = fisher_yates(size, xxhash64(lit(seed), "bucket"))
    return end_offsets.repartition(n_files, "bucket").select(
        "bucket",
        (col("end") - size).alias("first"),
        "tickets",
        evaluate_once(permutation).alias("places"),
    )
