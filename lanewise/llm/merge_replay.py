"""Vectorised byte-pair encoding (BPE) of all the words in a block of the corpus.

Words are stored contiguously as linked lists of tokens. An inverted index maps each mergeable pair,
keyed by the rank of its merged token, to the positions where it occurs. Merges are replayed in
rank order, each applied to all its positions in one step, and only adjacent pairs are reindexed.
"""

from __future__ import annotations

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    run_offsets,
)

_NONE = -1


class Vocabulary:
    """A byte-level BPE vocabulary and its merge table. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.size = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        # A sentinel larger than any pair keeps binary search results in bounds.
        self._pairs = np.append(left * self.size + right, self.size**2)
        self._merged = np.append(merged, _NONE)
        # Whether each token can merge into a token of lower rank (higher priority).
        self.jumps_queue = np.zeros(self.size, bool)
        self.jumps_queue[np.append(left[merged < left], right[merged < right])] = True

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot merge."""
        pairs = left.astype(np.int64) * self.size + right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word.

    Words must be non-empty. A word already in the vocabulary is encoded as that single token.
    """
    return _MergeReplay(words, vocabulary).run()


class _MergeReplay:
    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self._bounds = get_bytes_and_offsets(words)
        first_positions = self._bounds[:-1]
        last_positions = self._bounds[1:] - 1
        self._vocabulary = vocabulary
        self._token = vocabulary.byte_ids[data]
        self._next = np.arange(1, len(data) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._next[last_positions] = self._previous[first_positions] = _NONE

        ids = (
            pc.index_in(words.cast(pa.binary()), vocabulary.tokens)
            .fill_null(_NONE)
            .to_numpy()
        )
        in_vocab = ids != _NONE
        in_vocab_positions = concat_ranges(
            first_positions[in_vocab], np.diff(self._bounds)[in_vocab]
        )
        self._token[in_vocab_positions] = self._next[in_vocab_positions] = _NONE
        self._token[first_positions[in_vocab]] = ids[in_vocab]

        # The current merge rank of the pair at each position. Index entries that differ are stale.
        self._makes = np.full(len(data), _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []
        self._index(np.flatnonzero(self._next != _NONE))

    def run(self) -> pa.ListArray:
        while self._queue:
            rank = heapq.heappop(self._queue)
            candidates = np.concatenate(self._positions.pop(rank))
            positions = np.sort(candidates[self._makes[candidates] == rank])
            if len(positions):
                self._merge(
                    rank, self._due(rank, positions[run_offsets(positions)[:-1]])
                )
        token_positions = np.flatnonzero(self._token != _NONE)
        return to_list_array(
            self._token[token_positions], token_positions.searchsorted(self._bounds)
        )

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that sequential left-to-right BPE is guaranteed to merge."""
        if self._vocabulary.jumps_queue[rank]:
            positions = self._up_to_a_jump(rank, positions)
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        indices = np.arange(len(positions))
        index_in_run = indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[index_in_run % 2 == 0]

    def _up_to_a_jump(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return each word's positions through the first merge that may create a lower-rank pair.

        Later positions in the word are requeued so that the new pair is merged first.
        """
        new_tokens = np.full(len(positions), rank)
        following = self._next[self._next[positions]]
        # Reading past a word boundary gives an unrelated token, which at worst defers a merge.
        left = np.stack(
            [self._token[self._previous[positions]], new_tokens, new_tokens]
        )
        right = np.stack([new_tokens, new_tokens, self._token[following]])
        merge_ranks = self._vocabulary.merged(left, right)
        n_preemptions = lengths_to_offsets(
            ((merge_ranks != _NONE) & (merge_ranks < rank)).any(axis=0)
        )[:-1]
        word_offsets = run_offsets(self._bounds.searchsorted(positions, "right"))
        deferred = n_preemptions > np.repeat(
            n_preemptions[word_offsets[:-1]], np.diff(word_offsets)
        )
        if deferred.any():
            self._file(rank, positions[deferred])
        return positions[~deferred]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions]
        following = self._next[right_positions]
        self._token[positions] = rank
        self._token[right_positions] = self._makes[right_positions] = self._makes[
            positions
        ] = _NONE
        self._next[positions] = following
        has_next = following != _NONE
        self._previous[following[has_next]] = positions[has_next]
        preceding = self._previous[positions]
        self._index(np.append(preceding[preceding != _NONE], positions[has_next]))

    def _index(self, positions: np.ndarray) -> None:
        merge_ranks = self._vocabulary.merged(
            self._token[positions], self._token[self._next[positions]]
        )
        self._makes[positions] = merge_ranks
        entries = np.sort((merge_ranks << 32 | positions)[merge_ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(ranks).tolist()
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            self._file(rank, positions[start:stop])

    def _file(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._positions:
            self._positions[rank] = []
            heapq.heappush(self._queue, rank)
        self._positions[rank].append(positions)
