"""Byte-level BPE encoding and decoding from a rank file, with token IDs matching `tiktoken`.

Each task collects the distinct words in its partition and applies the merges to them in bulk (see
`merge_replay`). No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from lanewise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    returning_memory,
    slice_by_bytes,
)
from lanewise.llm.chunks import BLOCK_BYTES, ChunkCache, concat_list_groups
from lanewise.llm.frames import get_struct_fields, unwrap_rows, wrap_rows
from lanewise.llm.merge_replay import Vocabulary, encode_words

# The split pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Add an `ids` column with the full text's token IDs. Special tokens are treated as plain text.

    Null or empty text produces an empty list. Each row is encoded independently, regardless of
    its `doc_id`.
    """
    load_vocabulary = _broadcast_vocabulary(docs, ranks_path)

    @arrow_udf("array<int>")
    @returning_memory
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_blocks(batches, load_vocabulary())

    return docs.withColumn("ids", encode_udf("text"))


def decode(df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode `ids` into a binary `decoded` column.

    The result is null if the list is null or contains a null or unknown ID. The column is binary
    because a partial token sequence may end in the middle of a multi-byte character.
    """
    load_vocabulary = _broadcast_vocabulary(df, ranks_path)

    @arrow_udf("binary")
    @returning_memory
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary()
        for ids in batches:
            yield _decode(ids, vocabulary)

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Encode and decode in a single UDF to avoid sending the token IDs back to Python."""
    load_vocabulary = _broadcast_vocabulary(docs, ranks_path)

    @arrow_udf("ids array<int>, decoded binary")
    @returning_memory
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_blocks(batches, load_vocabulary()):
            decoded = _decode(ids, load_vocabulary())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    wrapped = wrap_rows(docs).withColumn("coded", round_trip_udf("row.text"))
    return unwrap_rows(wrapped, get_struct_fields(wrapped, "coded"))


def _broadcast_vocabulary(
    df: DataFrame, ranks_path: str | Path
) -> Callable[[], Vocabulary]:
    """Broadcast the vocabulary, pickled with its class definition, and return a loader for tasks."""
    pickled = cloudpickle.dumps(Vocabulary.read(ranks_path))
    broadcast = df.sparkSession.sparkContext.broadcast(pickled)
    return lambda: cloudpickle.loads(broadcast.value)


def _encode_blocks(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    # This regex engine uses the same Unicode version as `tiktoken`, so their letter classes match.
    pre_tokenize = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        words, offsets = [], [0]
        for chunk in chunks:
            words += [word for word, _ in pre_tokenize(chunk)]
            offsets.append(len(words))
        encoded = pa.array(words, pa.string()).dictionary_encode()
        ids = encode_words(encoded.dictionary, vocabulary).take(encoded.indices)
        return concat_list_groups(ids, np.array(offsets))

    cache = ChunkCache(encode_chunks)
    for texts in batches:
        for row_slice in slice_by_bytes(texts, BLOCK_BYTES):
            yield cache.joined(texts[row_slice])


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= vocabulary.size))
    )
    data, token_offsets = get_bytes_and_offsets(tokens)
    is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
    unknown_idx = tokens.is_null().to_numpy(zero_copy_only=False).nonzero()[0]
    is_invalid[offsets.searchsorted(unknown_idx, "right") - 1] = True
    return to_binary_array(data, token_offsets[offsets]).take(
        pa.array(range(len(id_lists)), mask=is_invalid)
    )
