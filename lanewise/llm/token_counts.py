"""Count BPE tokens without materializing the full encoding.

Most pre-tokens in ordinary text are vocabulary entries. The BPE merges do not always encode an
entry as a single token, so each entry is verified once before the job starts. Tasks count a
verified pre-token as one token and run the merges only on the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, models

from lanewise.llm.arrays import lengths_to_offsets, returning_memory, slice_by_bytes
from lanewise.llm.chunks import BLOCK_BYTES, ChunkCache

_PROBE_TEXT = "It's  42 o'clock,\n\n  café  ... isn't it? "


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, using a `tokenizers` BPE file.

    No special tokens are added, and there is no truncation or padding. A special token's string in
    the text counts as that token. Null or empty text has 0 tokens. Each row is counted
    independently, regardless of its id.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    _validate_tokenizer(tokenizer)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, find_single_token_words(tokenizer))
    )

    @arrow_udf("bigint")
    @returning_memory
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer_json, single_token_words = broadcast.value
        cache = ChunkCache(
            _TokenCounter(
                Tokenizer.from_str(tokenizer_json), single_token_words
            ).count_all
        )
        for texts in batches:
            for row_slice in slice_by_bytes(texts, BLOCK_BYTES):
                counts, offsets = cache.per_chunk(texts[row_slice])
                yield pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))

    return docs.withColumn("n_tokens", count_tokens_udf("text"))


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens in the vocabulary that encode to exactly one token."""
    model = tokenizer.model
    entries = {
        token.removesuffix(model.end_of_word_suffix or "")
        for token in tokenizer.get_vocab()
    }
    return frozenset(entry for entry in entries if len(model.tokenize(entry)) == 1)


class _TokenCounter:
    def __init__(self, tokenizer: Tokenizer, single_token_words: frozenset[str]):
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._between_added = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).split
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = single_token_words

    def count_all(self, chunks: list[str]) -> pa.Array:
        return pa.array(map(self._count, chunks), pa.int32())

    def _count(self, chunk: str) -> int:
        parts = self._between_added(chunk)
        count = len(parts) - 1
        for part in parts:
            for pre_token, _ in self._pre_tokens(self._normalise(part)):
                count += 1 if pre_token in self._whole else len(self._merge(pre_token))
        return count


def _validate_tokenizer(tokenizer: Tokenizer) -> None:
    """Reject tokenizers whose encoding of a word depends on the surrounding words."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not isinstance(tokenizer.model, models.BPE) or tokenizer.pre_tokenizer is None:
        raise ValueError("only BPE tokenizers with a pre-tokenizer can be counted")
    if any(
        t.lstrip or t.rstrip or t.single_word or " " in t.content for t in added_tokens
    ):
        raise ValueError("added tokens must be plain strings without spaces")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    counts, _ = ChunkCache(_TokenCounter(tokenizer, frozenset()).count_all).per_chunk(
        pa.array([_PROBE_TEXT])
    )
    if sum(counts.to_pylist()) != len(
        tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
    ):
        raise ValueError("the tokenizer's pre-tokens reach across white space")
