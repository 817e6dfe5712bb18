"""Running totals and row numbers over groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows into
blocks instead, so a large group spans many tasks. Each block is summed independently and then
offset by the same group's subtotals from the other blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
)

from lanewise.scratch import materialize_observing


def add_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total `<name>` and a group total `<name>_total` for each amount.

    `group` may be empty and its columns must be non-null; `order` must have no ties within a group.
    """
    # Range bounds are sampled, so materialize the blocks to give both consumers the same ones.
    blocks, metrics = materialize_observing(
        df.repartitionByRange(*group, *order).withColumns(
            {"_block": spark_partition_id(), "_all": lit(True)}
        ),
        expr("nvl(max(_block), 0) + 1 AS n_blocks"),
    )
    group = list(group) or ["_all"]
    block_window = Window.partitionBy("_block", *group)
    running_window = block_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = []
    for name, amount in amounts.items():
        running_offset, total_offset = (
            coalesce(f"_{name}_{suffix}", lit(0)) for suffix in ("before", "else")
        )
        totals += [
            (running_offset + F.sum(amount).over(running_window)).alias(name),
            (total_offset + F.sum(amount).over(block_window)).alias(f"{name}_total"),
        ]
    # Safe to broadcast: only a block's first and last groups can span blocks, so there are at most
    # two rows per shuffle partition.
    offsets = _block_offsets(blocks, group, amounts)
    broadcast_offsets = broadcast(
        offsets if metrics["n_blocks"] > 1 else offsets.limit(0)
    )
    # Partition by ID, since hash collisions would put several blocks in one task.
    partitioned = blocks.repartitionById(metrics["n_blocks"], "_block")
    return partitioned.join(broadcast_offsets, ["_block", *group], "left").select(
        *df.columns, *totals
    )


def add_row_numbers(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a column with the 1-based row number within each group."""
    numbered = add_running_totals(df, group, order, {output_col: lit(1).cast("bigint")})
    return numbered.drop(f"{output_col}_total")


def _block_offsets(
    blocks: DataFrame, group: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """For groups that span blocks, sum the amounts in preceding blocks and in all other blocks."""
    subtotals = blocks.groupBy("_block", *group).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy(*group).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        "_block",
        *group,
        count("*").over(full_window).alias("_n_blocks"),
        *(
            F.sum(name).over(preceding_window).alias(f"_{name}_before")
            for name in amounts
        ),
        *(
            (F.sum(name).over(full_window) - col(name)).alias(f"_{name}_else")
            for name in amounts
        ),
    ).filter(col("_n_blocks") > 1)
