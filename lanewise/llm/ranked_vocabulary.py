"""Convert a byte-level `tokenizers` file to ranks for `tiktoken`, which is several times faster.

`tokenizers` merges only the listed pairs, while `tiktoken` merges any pair that forms a token. They
agree on every text if the ids follow the merge order and each token's own bytes merge into that
token, because no other pair can then produce it. Both conditions are validated on load.
"""

from __future__ import annotations

import json
from pathlib import Path

from tiktoken import Encoding
from tokenizers import Tokenizer, pre_tokenizers

from lanewise.llm.bpe import SPLIT_PATTERN
from lanewise.llm.token_counts import find_single_token_words


def load_ranked_encoding(path: str | Path) -> Encoding:
    """Load an encoding that reproduces the file's token ids when all special tokens are allowed."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    added_tokens = tokenizer.get_added_tokens_decoder()
    pre_tokenizer = tokenizer.pre_tokenizer
    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token_id not in added_tokens
    }
    merged_ids = [
        vocab.get("".join(merge).replace(" ", ""), -1) for merge in model["merges"]
    ]
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and (pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space)
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
        and merged_ids == sorted(merged_ids)
        and vocab.keys() <= find_single_token_words(tokenizer)
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE whose ids follow its merges"
        )
    byte_decoder = _unicode_to_bytes()
    return Encoding(
        Path(path).name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocab.items()
        },
        special_tokens={
            token.content: token_id for token_id, token in added_tokens.items()
        },
    )


def _unicode_to_bytes() -> dict[int, int]:
    """Map code points from 256 to the non-printable bytes in order. Printable bytes need no entry."""
    alphabet = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    return dict(enumerate((byte for byte in range(256) if byte not in alphabet), 256))
