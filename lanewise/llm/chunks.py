"""Per-partition caching to avoid tokenizing the same text chunk repeatedly.

A chunk is a word plus its leading whitespace. With the standard BPE split patterns, no pre-token
extends from a word into the following whitespace, so a text's tokens are the concatenation of its
chunks' tokens. A task sees about one tenth as many distinct chunks as total words.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    is_space,
)

BLOCK_BYTES = 1 << 22
CACHE_BYTES = 1 << 25

# Non-ASCII Unicode whitespace code points.
_WIDE_SPACES = (
    *(0x85, 0xA0, 0x1680, 0x180E),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
_WIDE_SPACE_BYTES = [
    int.from_bytes(chr(code_point).encode()) for code_point in _WIDE_SPACES
]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class ChunkCache:
    """Per-task cache of `compute` results by chunk. Stops growing once it reaches `CACHE_BYTES`."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._values = compute([])

    def per_chunk(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the value of each chunk in order, and the offsets of each text's chunks."""
        chunks, offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        return self._look_up(encoded.dictionary).take(encoded.indices), offsets

    def joined(self, texts: pa.Array) -> pa.ListArray:
        """Concatenate the chunk values for each text. The values must be lists."""
        return concat_list_groups(*self.per_chunk(texts))

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        misses = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(misses))
        values = pa.concat_arrays([self._values, self._compute(misses.to_pylist())])
        # No eviction: frequent chunks appear early, so the first entries are the most useful.
        if self._chunks.nbytes + self._values.nbytes < CACHE_BYTES:
            self._chunks, self._values = (
                pa.concat_arrays([self._chunks, misses]),
                values,
            )
        return values.take(indices)


def concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by `group_offsets`."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = get_bytes_and_offsets(texts)
    is_ascii_space = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_ascii_space[1:] & ~is_ascii_space[:-1]
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = sum(data[multibyte_ends - i].astype(np.int32) << 8 * i for i in range(3))
    is_unicode_space = np.isin(suffixes, _WIDE_SPACE_BYTES) | np.isin(
        suffixes & 0xFFFF, _WIDE_SPACE_BYTES
    )
    is_boundary[multibyte_ends[is_unicode_space] + 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets).view(pa.string()), np.searchsorted(
        chunk_offsets, text_offsets
    )
