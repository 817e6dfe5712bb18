"""Word n-gram (shingle) sets for a batch of texts, and their signatures for similarity joins."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.arrays import (
    RollingHash,
    Words,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)

BITS_PER_SHINGLE = 4
CELL_BITS = 22
_BREVITY_BITS = 5


def bitmap_word_counts(sizes: np.ndarray) -> np.ndarray:
    """Return each set's bitmap length in 64-bit words, a power of two so bitmaps can be folded."""
    min_words = np.maximum(sizes * BITS_PER_SHINGLE / 64, 1)
    return 1 << np.ceil(np.log2(min_words)).astype(np.int64)


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles a set must share with another to reach `threshold`."""
    return -(-sizes.astype(np.int64) * threshold.numerator // threshold.denominator)


class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit integers, after ASCII lowercasing.

    A text shorter than `width` words yields a single shingle, and a text with no words yields none.
    The high bits of each value encode the shingle's inverted length and the rest are a hash, so
    long shingles, which tend to be rare, sort first.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        stops = starts + np.repeat(np.minimum(words.counts, width), counts)
        byte_offsets = lengths_to_offsets(words.ends - words.starts)
        max_rank = (1 << _BREVITY_BITS) - 1
        length_rank = max_rank - np.minimum(
            2 * (byte_offsets[stops] - byte_offsets[starts]) // width, max_rank
        )
        values = RollingHash(words.hashes()).of(starts, stops) >> _BREVITY_BITS
        values |= length_rank.view(np.uint64) << 64 - _BREVITY_BITS

        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            values[start:stop].sort()
        distinct_idx = run_offsets(values, parent_indices(offsets))[:-1]
        self.values = values[distinct_idx]
        self.bounds = distinct_idx.searchsorted(offsets)
        self.sizes = np.diff(self.bounds)

    def packed(self) -> pa.Array:
        return to_binary_array(self.values, self.values.itemsize * self.bounds)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit hashes that together identify each set."""
        hashes = mix64(self.values)
        return tuple(
            np.diff(lengths_to_offsets(h.view(np.int64))[self.bounds])
            for h in (hashes, mix64(hashes))
        )

    def signatures(self) -> dict:
        """Return each set's `size`, first shingle (`lead`) and `bitmap`, for indexing in a tree."""
        first_shingles = np.append(self.values.view(np.int64), 0)[self.bounds[:-1]]
        return {"size": self.sizes, "lead": first_shingles, "bitmap": self._bitmaps()}

    def _bitmaps(self) -> pa.Array:
        """Build a bitmap for each set by setting the bit that each of its shingles hashes to."""
        widths = 64 * bitmap_word_counts(self.sizes)
        offsets = lengths_to_offsets(widths)
        bit_positions = self.values.view(np.int64) & np.repeat(widths - 1, self.sizes)
        bits = np.zeros(offsets[-1], bool)
        bits[np.repeat(offsets[:-1], self.sizes) + bit_positions] = True
        return to_binary_array(np.packbits(bits), offsets // 8)

    def prefixes(
        self, frequency_tiers: np.ndarray, threshold: Fraction
    ) -> pa.ListArray:
        """Return enough prefix-filter keys for each set that any two similar sets share one.

        This holds for any global ordering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Here shingles
        are ordered by their hash cell's entry in `frequency_tiers`, then by value.

        In a large corpus even rare shingles match by chance, so each key combines a shingle with
        the next in that order. A missing shingle invalidates two such keys and an extra shingle
        invalidates one, so a shared key remains as long as the threshold is above 0.5.
        """
        tiers = frequency_tiers[self.values.view(np.int64) & (1 << CELL_BITS) - 1]
        ordered = self.values[
            np.argsort(parent_indices(self.bounds) << 8 | tiers, kind="stable")
        ]
        shingles_per_key = 2 if threshold > Fraction(1, 2) else 1
        max_miss_rate = shingles_per_key * (1 - threshold)
        lengths = np.minimum(
            self.sizes * max_miss_rate.numerator // max_miss_rate.denominator + 1,
            self.sizes,
        )
        first_idx = concat_ranges(self.bounds[:-1], lengths)
        last_idx = (
            np.minimum(
                first_idx + shingles_per_key, np.repeat(self.bounds[1:], lengths)
            )
            - 1
        )
        return to_list_array(
            (mix64(ordered[first_idx]) + ordered[last_idx]).view(np.int64),
            lengths_to_offsets(lengths),
        )
