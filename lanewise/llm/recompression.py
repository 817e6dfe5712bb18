"""Select anchors for sliding word windows from a recompression parse (Jeż, J. ACM 2016).

Each round replaces every run of one symbol with a new symbol, then does the same for every pair of
a "left" and a "right" symbol. Symbol names and sides are content hashes, so all tasks agree on them
without a shared dictionary, and identical passages get the same parse except near their boundaries.

Each symbol records its reach: the range of words that determines it regardless of further context.
A symbol is interior to any window that contains its reach. A window's anchor is its longest
interior symbol in the final round, so identical windows always share an anchor, and adjacent
windows usually do.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from lanewise.llm.arrays import RollingHash, Words, mix64, concat_ranges, run_offsets


class Symbols(NamedTuple):
    """The symbols of a parse. Each covers `length` words and has reach `reach_start:reach_stop`."""

    name: np.ndarray
    length: np.ndarray
    reach_start: np.ndarray
    reach_stop: np.ndarray


class AnchorSpans(NamedTuple):
    """Runs of consecutive windows that share an anchor, each with a hash of the words it covers."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def num_rounds_for_window(window_size: int) -> int:
    """Return the number of rounds after which a symbol's reach is about half a window.

    At that size, anchors rarely match by chance but are still shared by many windows. On average,
    a round makes symbols a third longer and widens their reach by three symbols.
    """
    return max(0, round(math.log((window_size / 2 + 9) / 11, 4 / 3)))


def parse(word_hashes: np.ndarray, n_rounds: int) -> Symbols:
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    for round_number in range(n_rounds):
        symbols = _compress_pairs(_compress_runs(symbols), round_number)
    return symbols


def find_anchor_spans(words: Words, window_size: int) -> AnchorSpans:
    """Group consecutive windows by anchor. At least one text must contain a full window.

    The texts are parsed as one sequence, since words outside a window cannot affect its interior.
    """
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window_size + 1, 0)
    )
    word_hashes = words.hashes()
    symbols = parse(word_hashes, num_rounds_for_window(window_size))
    anchor_idx = _select_anchors(symbols, starts, window_size)
    # A window with no interior symbol, such as a single repeated word, is its own anchor.
    offsets = run_offsets(np.where(anchor_idx < 0, ~starts, anchor_idx))
    start = starts[offsets[:-1]]
    anchor_idx = anchor_idx[offsets[:-1]]
    n_windows = np.diff(offsets)
    rolling_hash = RollingHash(word_hashes)
    content_hash = rolling_hash.of(start, start + n_windows + window_size - 1)
    reach_hash = rolling_hash.of(
        np.where(anchor_idx < 0, start, symbols.reach_start[anchor_idx]),
        np.where(anchor_idx < 0, start + window_size, symbols.reach_stop[anchor_idx]),
    )
    return AnchorSpans(
        start,
        n_windows,
        reach_hash ^ (symbols.name[anchor_idx] * (anchor_idx >= 0)),
        content_hash,
    )


def _compress_runs(symbols: Symbols) -> Symbols:
    """Merge each run of equal symbols. A run's boundaries depend on both of its neighbours."""
    offsets = run_offsets(symbols.name)
    hashes = symbols.name[offsets[:-1]]
    run_lengths = np.diff(offsets)
    runs = np.flatnonzero(run_lengths > 1)
    hashes[runs] = mix64(hashes[runs] + mix64(run_lengths[runs].view(np.uint64)))
    return _merge_symbols(symbols, offsets, hashes, looks_back=1, looks_ahead=1)


def _compress_pairs(symbols: Symbols, round_number: int) -> Symbols:
    """Merge left-right pairs. An unpaired symbol depends only on its pairing-side neighbour."""
    is_left = (symbols.name >> round_number & 1).astype(bool)
    offsets = np.flatnonzero(
        np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
    )
    first, last = offsets[:-1], offsets[1:] - 1
    hashes = symbols.name[first]
    pairs = np.flatnonzero(first != last)
    hashes[pairs] = mix64(mix64(hashes[pairs]) + symbols.name[last[pairs]])
    return _merge_symbols(
        symbols, offsets, hashes, looks_back=~is_left[first], looks_ahead=is_left[last]
    )


def _merge_symbols(
    symbols: Symbols,
    offsets: np.ndarray,
    hashes: np.ndarray,
    looks_back: np.ndarray | int,
    looks_ahead: np.ndarray | int,
) -> Symbols:
    """Build the next parse. Symbols needing out-of-bounds context get a reach no window contains."""
    word_offsets = np.insert(np.cumsum(symbols.length, dtype=np.int32), 0, 0)
    reach_start = np.insert(symbols.reach_start, 0, -1)[offsets[:-1] + 1 - looks_back]
    reach_stop = np.append(symbols.reach_stop, word_offsets[-1] + 1)[
        offsets[1:] - 1 + looks_ahead
    ]
    return Symbols(hashes, np.diff(word_offsets[offsets]), reach_start, reach_stop)


def _select_anchors(
    symbols: Symbols, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each window's anchor index, or -1. Break ties by hash, then by rightmost position."""
    indices = np.arange(len(symbols.name))
    length = np.minimum(symbols.length, 127).astype(np.int64)
    priority = length << 56 | (symbols.name >> 40).view(np.int64) << 32 | indices
    first = symbols.reach_start.searchsorted(starts)
    stop = symbols.reach_stop.searchsorted(starts + window_size, "right")
    best = np.maximum.reduceat(
        np.append(priority, 0), np.column_stack([first, stop]).ravel()
    )[::2]
    return np.where(first < stop, best & 0xFFFFFFFF, -1)
