"""Skew-aware joins between a large table that may have hot keys and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_FRACTION = 0.005
SAMPLE_FRACTION = 0.01
CROWDED_ROWS = 100_000
_MAX_OVERSIZED_KEYS = 1000
# Larger estimates are ignored because Spark overestimates sizes when it has no statistics.
_MAX_TRUSTED_ESTIMATE_BYTES = 128 * 1024**3


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on `key` without sending a hot key to a single task.

    The lookup is broadcast if its measured size is small; otherwise the join is salted. Hot keys
    are then detected in `df`, or in `like` if given, a cheaper table with the same keys.
    """
    if _fits_broadcast_threshold(lookup):
        if _measured_bytes(lookup) <= BROADCAST_BYTES:
            return df.join(broadcast(lookup), key, how)
        lookup = lookup.hint("merge")
    return salted_join(
        df, lookup, key, how, find_hot_keys(df if like is None else like, key)
    )


def preaggregated_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    how: str = "inner",
) -> DataFrame:
    """Join on `key`, pre-aggregating before a shuffle. The caller must aggregate the result.

    If Spark will broadcast the lookup, `df` is joined as is. Otherwise it is first reduced to
    `aggregates` per key and `group_cols`, which mitigates skew from hot keys.
    """
    if not _fits_broadcast_threshold(lookup):
        df = df.groupBy(key, *group_cols).agg(*aggregates)
    return df.join(lookup, key, how)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys that may account for at least `HOT_KEY_FRACTION` of the rows.

    At most 1 / `HOT_KEY_FRACTION` keys are returned. They are estimated from a sample and affect
    only how a join is partitioned, never its result.
    """
    sample = df.select(key).sample(SAMPLE_FRACTION, seed=0).filter(col(key).isNotNull())
    return sample.freqItems([key], HOT_KEY_FRACTION).first()[0]


def find_oversized_keys(sample: DataFrame, key: str) -> list:
    """Return the keys with over `CROWDED_ROWS` rows, estimated from a `SAMPLE_FRACTION` sample.

    Unlike `find_hot_keys`, this usually finds none. These keys also affect only partitioning.
    """
    counts = sample.filter(col(key).isNotNull()).groupBy(key).count()
    oversized = counts.filter(col("count") > CROWDED_ROWS * SAMPLE_FRACTION)
    return [
        row[key] for row in oversized.orderBy(desc("count")).take(_MAX_OVERSIZED_KEYS)
    ]


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, hot_keys: list
) -> DataFrame:
    """Run a shuffle join, salting `hot_keys` and null keys to spread them across all partitions.

    Only lookup rows for hot keys are replicated. The salt is a hash of the row and its input
    partition ID, so duplicate rows are spread too and a retried task produces the same salts.
    """
    is_hot = col(key).isin(hot_keys)
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_salt = pmod(F.hash(*df.columns, spark_partition_id()), lit(n_salts))
    row_salt = when(is_hot | col(key).isNull(), hash_salt).otherwise(0)
    lookup_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", row_salt)
        .join(lookup.withColumn("_salt", explode(lookup_salts)), [key, "_salt"], how)
        .drop("_salt")
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for file-backed data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def task_count(df: DataFrame, stored_bytes_per_task: int) -> int:
    """Return a task count that scales with the on-disk size of `df`, bounding the data per task."""
    spark, size = df.sparkSession, estimated_bytes(df)
    if size > _MAX_TRUSTED_ESTIMATE_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, size // stored_bytes_per_task)


def _fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _measured_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a DataFrame with a flat schema.

    Optimizer estimates are based on compressed file sizes and can be far too low.
    """
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    sizes = [
        str(8 * (len(df.columns) + 1)),
        *(f"nvl(octet_length(`{c}`), 0)" for c in string_cols),
    ]
    return df.selectExpr(f"nvl(sum({' + '.join(sizes)}), 0)").first()[0]
