from __future__ import annotations

import base64
import hashlib
import json

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from lanewise.llm import bpe, chunks, queries
from lanewise.llm.chunks import ChunkCache, tokenizer_file
from lanewise.llm.merge_replay import Vocabulary, encode_words
from lanewise.llm.token_counts import count_tokens, find_single_token_words
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_edge_case_rows,
    table,
)


@pytest.fixture(scope="module")
def ranks_path():
    return tokenizer_file(queries.ENCODING_RANKS)


@pytest.fixture(scope="module")
def library(ranks_path):
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return make_encoding(ranks, bpe.SPLIT_PATTERN)


def make_encoding(ranks, pattern):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=30),
    st.lists(st.text("abc", min_size=1, max_size=25), max_size=12),
)
def test_merge_replay_matches_sequential_bpe_for_any_ranks(tokens, words):
    entries = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(entries)}
    expected = list(map(make_encoding(ranks, ".+").encode_ordinary, words))
    assert (
        encode_words(pa.array(words, pa.string()), Vocabulary(ranks)).to_pylist()
        == expected
    )


def test_edge_case_rows_match_tiktoken_and_round_trip(odd_docs, ranks_path, library):
    result = bpe.decode(bpe.encode(odd_docs, ranks_path), ranks_path).collect()
    assert [row[:2] for row in result] == make_edge_case_rows()
    for row in result:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert bpe.round_trip(odd_docs, ranks_path).collect() == result
    assert_preserves_conflicting_columns(result)


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks_path, library):
    id_lists = [None, [], [5, None], [-1], library.encode_ordinary("fine"), [5, 60_000]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in bpe.decode(ids_df, ranks_path).collect()]
    assert decoded == [None, b"", None, None, b"fine", None]


def test_round_trip_report_matches_tiktoken(spark, samples, documents, library):
    encoded = ((row, library.encode_ordinary(row.text)) for row in documents.collect())
    expected = {
        (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row.text))
        for row, ids in encoded
    }
    assert set(queries.encoding_round_trip(spark, samples).collect()) == expected


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    assert find_single_token_words(tokenizer) == vocabulary.keys() - {"abc"}
    counts_df = count_tokens(table(spark, [(1, "abc ab")]), tmp_path / "tokenizer.json")
    assert counts_df.first().n_tokens == 3


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_edge_case_token_counts_match_hugging_face(odd_docs, name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    result = count_tokens(odd_docs, tokenizer_file(name)).collect()
    expected = [len(tokenizer.encode(text or "")) for _, text in make_edge_case_rows()]
    assert [row.n_tokens for row in result] == expected
    assert_preserves_conflicting_columns(result)


def test_token_length_report_matches_hugging_face(spark, samples, documents):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.COUNTING_TOKENIZER)))
    token_counts = (
        (row, len(tokenizer.encode(row.text))) for row in documents.collect()
    )
    expected = {
        (row.doc_id, len(row.text.encode()), n, n > 2048) for row, n in token_counts
    }
    assert set(queries.token_lengths(spark, samples).collect()) == expected


def test_rejects_tokenizer_that_strips_whitespace_around_added_tokens(
    no_docs, tmp_path
):
    tokenizer_config = json.loads(
        tokenizer_file(queries.PACKING_TOKENIZER).read_text(encoding="utf-8")
    )
    tokenizer_config["added_tokens"][0]["lstrip"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="added tokens"):
        count_tokens(no_docs, tmp_path / "tokenizer.json")


@pytest.mark.parametrize(("cache_bytes", "n_computed"), [(1 << 20, 3), (0, 5)])
def test_chunks_are_computed_once_while_cache_has_capacity(
    monkeypatch, cache_bytes, n_computed
):
    monkeypatch.setattr(chunks, "CACHE_BYTES", cache_bytes)
    computed_chunks = []

    def compute_lengths(uncached_chunks):
        computed_chunks.extend(uncached_chunks)
        return pa.array(map(len, uncached_chunks), pa.int32())

    cache = ChunkCache(compute_lengths)
    values = [
        cache.per_chunk(pa.array([text]))[0].to_pylist()
        for text in ("a bb bb", "a c bb")
    ]
    assert (values, len(computed_chunks)) == ([[1, 3, 3], [1, 2, 3]], n_computed)


def test_empty_table(no_docs, ranks_path):
    assert bpe.round_trip(no_docs, ranks_path).collect() == []
    assert (
        count_tokens(no_docs, tokenizer_file(queries.COUNTING_TOKENIZER)).collect()
        == []
    )
