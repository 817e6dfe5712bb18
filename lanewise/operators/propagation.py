"""Propagate values through a DAG, resolving a block of edges at a time instead of a single edge."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lanewise.operators.graph_blocks import EDGES_PER_BLOCK, block_means
from lanewise.scratch import materialize, materialize_counting

log = logging.getLogger(__name__)


def propagate_means(
    edges: DataFrame, seeds: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return (`node`, `value`) with the weighted mean of the source values for every `dst`.

    `edges` are (`src`, `dst`, `weight`, `area`), with integer weights and one `area` per `dst`.
    Every `src` must also be a `dst` or have a (`node`, `value`) row in `seeds`. Each iteration
    propagates values as far as possible within a block and carries over only unresolved edges.
    """
    totals = edges.groupBy("dst").agg(F.sum("weight").alias("total"))
    pending = edges.join(totals, "dst").withColumn("sum", lit(0.0))
    updates = seeds
    resolved = []
    while True:
        pending, n_pending = materialize_counting(_with_known_values(pending, updates))
        if not n_pending:
            return reduce(DataFrame.union, resolved, seeds.limit(0))
        log.info("pass %d over %d unsettled edges", len(resolved) + 1, n_pending)
        n_blocks = math.ceil(n_pending / edges_per_block)
        updates = materialize(
            _solve_blocks(pending.repartitionByRange(n_blocks, "area", "dst", "src"))
        )
        resolved.append(updates)
        pending = pending.join(updates, col("dst") == col("node"), "left_anti")


def _with_known_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Aggregate each node's incoming edges from resolved sources into one with a null `src`."""
    is_known = col("node").isNotNull()
    return (
        edges.join(values, coalesce("src", "dst") == col("node"), "left")
        .groupBy(when(~is_known, col("src")).alias("src"), "dst", "area", "total")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(coalesce(col("weight") * col("value"), "sum")).alias("sum"),
        )
    )


def _solve_blocks(blocks: DataFrame) -> DataFrame:
    def solve_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block_batches = list(batches)
        if block_batches:
            yield block_means(pd.concat(block_batches))

    return blocks.mapInPandas(solve_block, "node string, value double")
