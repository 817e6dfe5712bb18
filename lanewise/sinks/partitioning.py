"""Partitioning schemes for result tables, so that updates rewrite only affected partitions.

A partition is a unit of overwrite, not of parallelism: a large one is written by many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, floor, lit, pmod, xxhash64

from lanewise.functions.clock import MINUTE, epoch_seconds

# Sentinel period for rows with a null timestamp. It sorts after all other periods.
OPEN_PERIOD = 999_999_999_999


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A partition column and the expression that computes it.

    The name encodes the parameters so that a table can reject writes that use different ones.
    """

    name: str
    value: Column


def single_partition() -> Partitioning:
    """Use one partition, for tables of bounded size where an update may change any row."""
    return Partitioning("whole", lit(0))


def by_column(name: str) -> Partitioning:
    return Partitioning(name, col(name))


def by_period(time_col: str, minutes: int) -> Partitioning:
    """Partition by fixed-length period, identified by the Unix time of its start."""
    period_seconds = minutes * MINUTE
    start = floor(epoch_seconds(time_col) / period_seconds) * period_seconds
    return Partitioning(f"period_of_{minutes}m", coalesce(start, lit(OPEN_PERIOD)))


def by_hash(key: str, num_buckets: int) -> Partitioning:
    return Partitioning(
        f"bucket_of_{num_buckets}", pmod(xxhash64(key), lit(num_buckets))
    )


def by_id_range(key: str, range_size: int, num_buckets: int) -> Partitioning:
    """Assign ranges of `range_size` consecutive IDs round-robin to a fixed number of buckets.

    This colocates IDs issued close together while keeping the partition count bounded.
    Null IDs go to bucket -1.
    """
    bucket = pmod(expr(f"`{key}` div {range_size}"), lit(num_buckets))
    return Partitioning(
        f"range_of_{range_size}_in_{num_buckets}", coalesce(bucket, lit(-1))
    )
