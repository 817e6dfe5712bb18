"""Pairwise set comparison within arbitrarily large groups, split into bounded-size tiles.

Members are rows of (`group`, `node`, `size`, `lead`, `bitmap`), plus `shingles` for exact matching.
Each group is hash-partitioned into blocks, and a tile is a single block or a pair of blocks. Each
task runs the signature tree search over the tiles in its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lanewise.llm.arrays import parent_indices, returning_memory, run_offsets
from lanewise.llm.signature_tree import Tiles
from lanewise.operators.skew import lookup_join
from lanewise.scratch import materialize, materialize_counting

MAX_BLOCK_SIZE = 2048
_MIN_BLOCK_SIZE = 128
_SHINGLES_PER_MEMBER = 1024
_BYTES_PER_BATCH = 1 << 22
_TILE_KEY = ["group", "row_block", "column_block"]


def spanning_edges(
    members: DataFrame, threshold: Fraction, block_members: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return edges (`src`, `dst`) that span the connected components of the similarity graph.

    The first pass compares members within each block, which resolves most groups. In a multi-block
    group, the largest component is then compared with every block, and all members connected to it
    form the group's core. Core members need no further comparison with each other, so a large group
    of near-duplicates takes two passes, and only its non-core members are compared across blocks.
    """
    df = _assign_blocks(members, block_members).withColumn("root", col("node"))
    diagonal = _diagonal_tiles(
        df.withColumn("core", lit(None).cast("bigint")), col("block")
    )
    components, n_unresolved = materialize_counting(
        _connect_within_tiles(diagonal, threshold), col("n_blocks") > 1
    )
    pass_results = [components]
    if n_unresolved:
        core_pass = _connect_within_tiles(
            _pair_with_largest_component(components.filter("n_blocks > 1")), threshold
        )
        components, n_unresolved = materialize_counting(
            core_pass, col("root") != col("core")
        )
        pass_results.append(components)
    if n_unresolved:
        merged = _connect_within_tiles(
            _stray_tiles(components, block_members), threshold, is_last=True
        )
        pass_results.append(merged.distinct())
    edges = (
        result.filter("root != node").select("root", "node") for result in pass_results
    )
    return reduce(DataFrame.union, edges).toDF("src", "dst")


def all_similarity_edges(
    members: DataFrame, threshold: Fraction, block_members: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return all similar pairs in each group as (`src`, `dst`, `similarity`), lower node first."""

    @returning_memory
    def find_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tile_ids in _rebatch_by_tile(batches):
            for a, b, similarity in Tiles(batch, tile_ids, threshold).similar_pairs():
                endpoints = batch["node"].take(np.minimum(a, b)), batch["node"].take(
                    np.maximum(a, b)
                )
                yield pa.record_batch(
                    [*endpoints, similarity], ["src", "dst", "similarity"]
                )

    tiles = _cross_block_tiles(
        _assign_blocks(members, block_members),
        col("block"),
        _index_range(col("n_blocks")),
    )
    return (
        _partition_by_tile(tiles)
        .mapInArrow(find_similar_pairs, "src bigint, dst bigint, similarity double")
        .distinct()
    )


def _assign_blocks(members: DataFrame, block_members: int) -> DataFrame:
    block_counts = members.groupBy("group").agg(
        _n_blocks(lit(True), block_members).alias("n_blocks")
    )
    df = lookup_join(
        members, materialize(block_counts.filter("n_blocks > 1")), "group", "left"
    )
    return df.fillna(1, "n_blocks").withColumn("block", _block_id(col("n_blocks")))


def _pair_with_largest_component(df: DataFrame) -> DataFrame:
    """Replicate each group's largest component, at most one block in size, to all its blocks."""
    component_sizes = df.groupBy("group", "root").count()
    cores = component_sizes.groupBy("group").agg(
        F.max(struct("count", "root")).root.alias("core")
    )
    df = lookup_join(df.drop("core"), materialize(cores), "group")
    is_core = col("root") == col("core")
    target_blocks = when(is_core, _index_range(col("n_blocks"))).otherwise(
        array("block")
    )
    return _diagonal_tiles(df, explode(target_blocks))


def _stray_tiles(df: DataFrame, block_members: int) -> DataFrame:
    """Pair each block of non-core members with every block in its group."""
    is_non_core = col("root") != col("core")
    block_counts = df.groupBy("group").agg(
        _n_blocks(is_non_core, block_members).alias("n_stray"),
        _n_blocks(~is_non_core, block_members).alias("n_core"),
    )
    df = lookup_join(df, materialize(block_counts.filter("n_stray > 0")), "group")
    n_non_core = col("n_stray")
    n_core = col("n_core")
    block = when(is_non_core, _block_id(n_non_core)).otherwise(
        n_non_core + _block_id(n_core)
    )
    return _cross_block_tiles(
        df,
        block,
        _index_range(when(is_non_core, n_non_core + n_core).otherwise(n_non_core)),
    )


def _n_blocks(condition: Column, block_members: int) -> Column:
    """Compute the block count for rows matching `condition`, weighting large sets as several members.

    Smaller blocks increase parallelism, but each is replicated once per block it is paired with.
    Block size therefore grows with the square root of the group size, up to `block_members`.
    """
    weight = greatest(lit(1), col("size") / _SHINGLES_PER_MEMBER)
    total_weight = F.sum(when(condition, weight).otherwise(0))
    block_size = least(
        greatest(2 * sqrt(total_weight), lit(_MIN_BLOCK_SIZE)), lit(block_members)
    )
    return ceil(total_weight / block_size)


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _diagonal_tiles(df: DataFrame, block: Column) -> DataFrame:
    return df.withColumn("row_block", block).withColumn(
        "column_block", col("row_block")
    )


def _cross_block_tiles(
    df: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    df = df.withColumn("block", block).withColumn("partner", explode(partner_blocks))
    return df.withColumns(
        {
            "row_block": least("block", "partner"),
            "column_block": greatest("block", "partner"),
        }
    )


def _partition_by_tile(tiles: DataFrame, *order: Column | str) -> DataFrame:
    return tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, *order, "node"
    )


def _connect_within_tiles(
    tiles: DataFrame, threshold: Fraction, is_last: bool = False
) -> DataFrame:
    """Assign one `root` to each connected component in a tile, using `core` if it is a member.

    Each member is returned once, from its own block. The last pass returns only one row for each
    previous root that was merged into another component.
    """
    output_template = (
        tiles.select("node", "root") if is_last else tiles.drop(*_TILE_KEY[1:])
    )
    output_columns = output_template.columns

    @returning_memory
    def merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_ids in _rebatch_by_tile(batches):
            offsets = run_offsets(tile_ids, batch["root"].to_numpy())
            root_indices = Tiles(batch, tile_ids, threshold).components(
                offsets[parent_indices(offsets)]
            )
            batch = batch.drop_columns("root").append_column(
                "root", batch["root"].take(root_indices)
            )
            if is_last:
                yield batch.select(output_columns).take(
                    offsets[:-1][root_indices[offsets[:-1]] != offsets[:-1]]
                )
            else:
                yield batch.select(output_columns).filter(
                    pc.equal(batch["row_block"], batch["block"])
                )

    core_first = col("root") != col("core")
    return _partition_by_tile(tiles, core_first, "root").mapInArrow(
        merge_components, output_template.schema.toNullable()
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted rows in batches of complete tiles, a few megabytes each, with their tile ids."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        offsets = run_offsets(*(buffer[name].to_numpy() for name in _TILE_KEY))
        rows_per_batch = max(1, len(buffer) * _BYTES_PER_BATCH // buffer.nbytes)
        # Keep the last tile buffered because it may continue in the next batch.
        splits = run_offsets(offsets[:-2] // rows_per_batch).tolist()
        for start, stop in zip(splits, splits[1:]):
            yield buffer[offsets[start] : offsets[stop]], parent_indices(
                offsets[start : stop + 1]
            )
        buffer = buffer[offsets[-2] :]
    if buffer is not None:
        yield buffer, np.zeros(len(buffer), np.int64)
