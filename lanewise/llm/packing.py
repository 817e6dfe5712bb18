"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so the plan is built from a histogram of lengths.
Spark assigns row numbers within each length, and these map pieces to slots in the plan. The whole
corpus is therefore packed globally, avoiding the waste of packing each partition separately.
"""

from __future__ import annotations

import pickle
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tiktoken import Encoding

from lanewise.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    returning_memory,
    slice_by_bytes,
)
from lanewise.llm.chunks import BLOCK_BYTES, ChunkCache
from lanewise.llm.frames import unwrap_rows, wrap_rows
from lanewise.llm.packing_plan import PackingPattern, plan_sequences
from lanewise.llm.ranked_vocabulary import load_ranked_encoding
from lanewise.llm.repeated_rows import with_unique_ids
from lanewise.scratch import materialize

SEQUENCE_LENGTH = 2048
TOKENS_PER_SALT_BUCKET = 1 << 16

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_number",
    "n_pieces",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise documents into (`doc_id`, `piece`, `start`, `length`, `ids`) rows.

    `tokenizer_path` is a byte-level `tokenizers` file. `eos_id` is appended to every document, so
    null or empty text yields only that id. Documents longer than `capacity` are split into
    full-length pieces, except that the first may be shorter. `ids` holds little-endian uint32
    values. Each row is a document, even if its id is null or duplicated; other columns are dropped.
    """
    # Broadcast pickled bytes so the loaded tables are freed with the task, not held by idle workers.
    sc = docs.sparkSession.sparkContext
    broadcast_encoding = sc.broadcast(
        pickle.dumps(load_ranked_encoding(tokenizer_path))
    )

    @returning_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = pickle.loads(broadcast_encoding.value)
        cache = ChunkCache(lambda chunks: _encode(chunks, encoding))
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BLOCK_BYTES):
                ids = cache.joined(batch["text"][row_slice])
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids, capacity, eos_id
                )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, both from 0 with no gaps.

    Placement depends on `length`, `doc_id` and `piece`, not on input order. Duplicates on all three
    are distributed like any other pieces, however many there are. Raises `ValueError` for a length
    outside 1 to `capacity`. A piece with a unique key is materialized once and shuffled once.
    """
    rows = materialize(wrap_rows(pieces).withColumn("length", col("row.length")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    # Safe to broadcast: the plan has a few rows per possible length, regardless of corpus size.
    placements = pieces.sparkSession.createDataFrame(
        _build_placements(plan_sequences(counts, capacity))
    )
    placed_pieces = (
        _number_pieces_by_length(rows, counts, capacity)
        .join(broadcast(placements), "length")
        .withColumn("turn", col("number") - col("first_number"))
        .filter("turn >= 0 AND turn < n_pieces")
    )
    outputs = {
        "sequence_id": expr("first_sequence + turn div each"),
        "offset": expr("first_offset + turn % each * length"),
    }
    return unwrap_rows(placed_pieces, outputs)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into (`sequence_id`, `ids`, `doc_ids`, `offsets`) rows."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _encode(chunks: list[str], encoding: Encoding) -> pa.ListArray:
    has_special_token = re.compile(
        "|".join(map(re.escape, encoding.special_tokens_set))
    ).search
    ids, offsets = array("I"), [0]
    for chunk in chunks:
        if has_special_token(chunk):
            ids.extend(encoding.encode(chunk, allowed_special="all"))
        else:
            ids.extend(encoding.encode_ordinary(chunk))
        offsets.append(len(ids))
    return to_list_array(np.array(ids, np.uint32), np.array(offsets))


def _build_piece_batch(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_index = parent_indices(lengths_to_offsets(n_pieces))
    piece_index = concat_ranges(0, n_pieces)
    ends = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(
                tokens, tokens.itemsize * lengths_to_offsets(ends - starts)
            ),
        }
    )


def _number_pieces_by_length(
    rows: DataFrame, counts: dict[int, int], capacity: int
) -> DataFrame:
    """Assign 1-based row numbers within each length, salting frequent lengths to avoid skew."""
    bucket_counts = [
        1 + counts.get(n, 0) * n // TOKENS_PER_SALT_BUCKET for n in range(capacity + 1)
    ]
    salted_key = ["length", "lane"]
    n_buckets = expr(f"array({', '.join(map(str, bucket_counts))})[int(length)]")
    rows = with_unique_ids(rows, xxhash64("row.doc_id", "row.piece"), col("length"))
    rows = rows.withColumn("lane", pmod("ticket", n_buckets))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = (
        rows.groupBy(*salted_key)
        .count()
        .select(*salted_key, (running_total - col("count")).alias("before"))
    )
    return (
        rows.withColumn(
            "in_lane",
            row_number().over(Window.partitionBy(*salted_key).orderBy("ticket")),
        )
        .join(offsets.hint("merge"), salted_key)
        .withColumn("number", col("before") + col("in_lane"))
    )


def _build_placements(plan: list[PackingPattern]) -> pa.Table:
    """Map ranges of piece numbers to sequences and offsets, with one row per pattern and length."""
    placements = []
    n_placed = Counter()
    sequence_id = 0
    for lengths, repeats in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            placements.append(
                (
                    length,
                    n_placed[length] + 1,
                    per_sequence * repeats,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            n_placed[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )
