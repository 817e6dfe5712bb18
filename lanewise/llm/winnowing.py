"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A rolling hash is computed for each n-gram of `gram` code points, and the minimum of every `window`
consecutive hashes is selected, taking the rightmost on ties. Two texts with a common substring of
`gram + window - 1` code points therefore select the same hash at the same offset within it, while
matches shorter than `gram` are never detected. About 2 / (`window` + 1) of positions are selected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, array_union, arrow_udf, size, when

from lanewise.llm.arrays import (
    RollingHash,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
)

GRAM_SIZE = 20
WINDOW_SIZE = 45
_WINDOWS_PER_CHUNK = 1 << 18


def fingerprint(
    text: Column | str, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return the fingerprint of the full text as an ordered array of (`position`, `hash`).

    Positions are 0-based code point offsets. Null or empty text gives an empty array, and any other
    text too short for a full window gives a single entry.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be positive")

    @arrow_udf("array<struct<position: int, hash: bigint>>")
    def winnow_udf(texts: pa.Array) -> pa.Array:
        positions, hashes = zip(
            *(_winnow(text.as_py() or "", gram, window) for text in texts)
        )
        columns = [np.concatenate(positions).astype(np.int32), np.concatenate(hashes)]
        entries = pa.StructArray.from_arrays(columns, ["position", "hash"])
        return to_list_array(entries, lengths_to_offsets(list(map(len, positions))))

    return winnow_udf(text)


def add_fingerprints(
    docs: DataFrame, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add a `fingerprint` column. Identical texts get identical fingerprints, regardless of id."""
    return docs.withColumn("fingerprint", fingerprint("text", gram, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def gram_hashes(text: str, gram: int) -> np.ndarray:
    """Hash the n-gram at each position. Text shorter than `gram` is treated as a single n-gram."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    gram = max(1, min(gram, len(code_points)))
    return (
        RollingHash(code_points)
        .of(slice(len(code_points) - gram + 1), slice(gram, None))
        .view(np.int64)
    )


def _winnow(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Winnow the text in overlapping chunks, which bounds memory without changing the result."""
    overlap = gram + window - 2
    positions, hashes = [], []
    for start in range(0, max(1, len(text) - overlap), _WINDOWS_PER_CHUNK):
        chunk_hashes = gram_hashes(
            text[start : start + _WINDOWS_PER_CHUNK + overlap], gram
        )
        min_indices = _rightmost_minima(chunk_hashes, min(window, len(chunk_hashes)))
        positions.append(start + min_indices)
        hashes.append(chunk_hashes[min_indices])
    positions = np.concatenate(positions)
    hashes = np.concatenate(hashes)
    unique_indices = run_offsets(positions)[:-1]
    return positions[unique_indices], hashes[unique_indices]


def _rightmost_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of the sliding-window minima, computed by doubling the width."""
    indices = np.arange(len(values), dtype=np.int32)
    width = 1
    while width < window:
        step = min(width, window - width)
        right_is_min = values[step:] <= values[:-step]
        indices = np.maximum(indices[:-step], indices[step:] * right_is_min)
        values = np.minimum(values[step:], values[:-step])
        width += step
    return indices[run_offsets(indices)[:-1]]
