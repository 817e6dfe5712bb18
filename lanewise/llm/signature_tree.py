"""Set similarity search within bounded-size tiles, using dual-tree traversal of signature trees.

The sets in a tile are the leaves of a binary tree. Each node stores the OR of its leaves' bitmaps
and their size range, which give an upper bound on the overlap between the leaves of two nodes.
The traversal prunes node pairs whose bound is below the threshold. All trees in a batch of tiles
are stored in the same arrays and traversed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lanewise.llm.arrays import get_bytes_and_offsets, concat_ranges, run_offsets
from lanewise.llm.shingles import bitmap_word_counts, min_overlap

_WORDS_PER_BATCH = 1 << 17

Pairs = tuple[np.ndarray, np.ndarray]


class _TreeLevel(NamedTuple):
    """The nodes at one tree level. `slack` is the maximum number of bit collisions in any leaf."""

    tile: np.ndarray
    bitmap: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    slack: np.ndarray
    leaf_bounds: np.ndarray
    child_bounds: np.ndarray | None

    def parents(self) -> _TreeLevel:
        left = np.flatnonzero(
            concat_ranges(0, np.diff(run_offsets(self.tile))) % 2 == 0
        )
        child_bounds = np.append(left, len(self.tile))
        right = child_bounds[1:] - 1
        return _TreeLevel(
            self.tile[left],
            self.bitmap[left] | self.bitmap[right],
            np.minimum(self.min_size[left], self.min_size[right]),
            np.maximum(self.max_size[left], self.max_size[right]),
            np.maximum(self.slack[left], self.slack[right]),
            self.leaf_bounds[child_bounds],
            child_bounds,
        )

    def may_be_similar(
        self, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the node pairs whose Jaccard upper bound meets the threshold.

        A shared shingle sets a bit in both bitmaps, so overlap is at most common bits plus `slack`.
        """
        common_bits = np.bitwise_count(self.bitmap[a] & self.bitmap[b]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(
            common_bits + np.minimum(self.slack[a], self.slack[b]),
            np.minimum(self.max_size[a], self.max_size[b]),
        )
        size_sum = np.maximum(self.min_size[a], overlap) + np.maximum(
            self.min_size[b], overlap
        )
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    def children(self, a: np.ndarray, b: np.ndarray) -> Pairs:
        left = self.child_bounds[a, None] + np.array([0, 0, 1, 1])
        right = self.child_bounds[b, None] + np.array([0, 1, 0, 1])
        exists = (left < self.child_bounds[a + 1, None]) & (
            right < self.child_bounds[b + 1, None]
        )
        is_valid = exists & (left <= right)
        return left[is_valid], right[is_valid]


class Tiles:
    """Similarity search over rows of `size`, `lead` and `bitmap`; exact if `shingles` is present."""

    def __init__(
        self, batch: pa.RecordBatch, tile_ids: np.ndarray, threshold: Fraction
    ):
        self._tile, self._threshold = tile_ids, threshold
        self._sizes = batch["size"].to_numpy()
        self._leads = batch["lead"].to_numpy()
        self._bitmaps = _unpack_uint64(batch["bitmap"])
        self._shingles = (
            _unpack_uint64(batch["shingles"])
            if "shingles" in batch.column_names
            else None
        )
        self._roots = np.arange(len(batch))

    def components(self, roots: np.ndarray) -> np.ndarray:
        """Return the lowest row index in each row's connected component, starting from `roots`.

        Rows that are already connected are skipped, so a tile of near-duplicates takes about one
        comparison per row. Without shingles, any pair that passes the bitmap filter is an edge.
        """
        self._roots = roots.copy()
        for a, b in self._candidates():
            while len(disconnected := np.flatnonzero(self._roots[a] != self._roots[b])):
                a, b = a[disconnected], b[disconnected]
                _, selected = np.unique(
                    np.maximum(self._roots[a], self._roots[b]), return_index=True
                )
                matched = (
                    selected[self._is_similar(a[selected], b[selected])]
                    if self._shingles
                    else selected
                )
                self._unite(a[matched], b[matched])
                a = np.delete(a, selected)
                b = np.delete(b, selected)
        return self._roots

    def similar_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all pairs of similar rows within each tile, with their Jaccard similarity."""
        for a, b in self._candidates():
            intersection, union = self._overlaps(a, b)
            is_similar = self._reaches_threshold(intersection, union)
            yield a[is_similar], b[is_similar], (intersection / union)[is_similar]

    def _candidates(self) -> Iterator[Pairs]:
        """Yield candidate pairs, building separate trees for each bitmap width.

        Each set is indexed at every width from its own down to that of its smallest possible match.
        """
        max_widths = bitmap_word_counts(self._sizes)
        min_widths = bitmap_word_counts(min_overlap(self._sizes, self._threshold))
        # Sort by size bucket and first shingle so similar sets are adjacent and bitmaps stay sparse.
        order = np.lexsort(
            (self._leads, np.floor(8 * np.log2(self._sizes)), self._tile)
        )
        for width in np.unique(max_widths).tolist():
            rows = order[((min_widths <= width) & (width <= max_widths))[order]]
            tile_sizes = np.diff(run_offsets(self._tile[rows]))
            if len(rows := rows[np.repeat(tile_sizes > 1, tile_sizes)]):
                yield from self._traverse(rows, self._build(rows, width))

    def _build(self, rows: np.ndarray, width: int) -> list[_TreeLevel]:
        words, offsets = self._bitmaps
        n_words = np.diff(offsets)[rows]
        chunks = words[concat_ranges(offsets[rows], n_words)].reshape(-1, width)
        bitmap = np.bitwise_or.reduceat(chunks, (np.cumsum(n_words) - n_words) // width)
        sizes = self._sizes[rows]
        leaf_bounds = np.arange(len(rows) + 1)
        slack = sizes - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
        levels = [
            _TreeLevel(self._tile[rows], bitmap, sizes, sizes, slack, leaf_bounds, None)
        ]
        while (np.diff(levels[-1].tile) == 0).any():
            levels.append(levels[-1].parents())
        return levels

    def _traverse(self, rows: np.ndarray, levels: list[_TreeLevel]) -> Iterator[Pairs]:
        """Traverse node pairs depth-first in bounded batches, starting at each (root, root) pair."""
        batch_size = max(1, _WORDS_PER_BATCH // levels[0].bitmap.shape[1])
        root_nodes = np.arange(len(levels[-1].tile))
        stack = [(len(levels) - 1, root_nodes, root_nodes)]
        while stack:
            height, a, b = stack.pop()
            if len(a) > batch_size:
                stack.append((height, a[batch_size:], b[batch_size:]))
            level = levels[height]
            a = a[:batch_size]
            b = b[:batch_size]
            if len(a):
                disconnected = ~self._are_connected(rows, level, a, b)
                a, b = a[disconnected], b[disconnected]
                is_candidate = level.may_be_similar(a, b, self._threshold)
                if height:
                    stack.append(
                        (height - 1, *level.children(a[is_candidate], b[is_candidate]))
                    )
                else:
                    yield rows[a[is_candidate]], rows[b[is_candidate]]

    def _are_connected(
        self, rows: np.ndarray, level: _TreeLevel, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Check whether all leaves under both nodes already belong to the same component."""
        first = a.min()
        offsets = level.leaf_bounds[first : b.max() + 2]
        roots = self._roots[rows[offsets[0] : offsets[-1]]]
        min_root = np.minimum.reduceat(roots, offsets[:-1] - offsets[0])
        max_root = np.maximum.reduceat(roots, offsets[:-1] - offsets[0])
        return (min_root[a - first] == max_root[b - first]) & (
            min_root[b - first] == max_root[a - first]
        )

    def _is_similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._reaches_threshold(*self._overlaps(a, b))

    def _reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )

    def _overlaps(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, offsets = self._shingles
        intersection = np.zeros(len(a), np.int64)
        for pair_index, (i, j) in enumerate(zip(a.tolist(), b.tolist())):
            sets = (
                values[offsets[i] : offsets[i + 1]],
                values[offsets[j] : offsets[j + 1]],
            )
            intersection[pair_index] = len(np.intersect1d(*sets, assume_unique=True))
        return intersection, self._sizes[a] + self._sizes[b] - intersection

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        roots = self._roots
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        self._roots = roots


def _unpack_uint64(binary_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(binary_array)
    return data.view(np.uint64), offsets // 8
