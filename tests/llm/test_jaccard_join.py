from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import queries, tiling
from lanewise.llm.jaccard_join import JaccardJoin
from lanewise.llm.shingles import CELL_BITS, ShingleSets
from lanewise.llm.signature_tree import Tiles
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)


def get_shingles(text, width) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    n_shingles = max(len(words) - width + 1, bool(words))
    return frozenset(tuple(words[i : i + width]) for i in range(n_shingles))


def find_similar_pairs(shingle_sets, threshold: Fraction) -> dict:
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b)
    }


def compute_expected_components(rows, width, threshold) -> Counter:
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    for i, j in find_similar_pairs(shingle_sets, threshold):
        merged = components[i] | components[j]
        for member in merged:
            components[member] = merged
    member_ids = [
        [rows[n][0] for n in members if rows[n][0] is not None]
        for members in components
    ]
    return Counter(
        (row[0], len(s), min(ids, default=None))
        for row, s, ids in zip(rows, shingle_sets, member_ids)
    )


def collect_result_counts(components_df) -> Counter:
    return Counter(tuple(row)[:3] for row in components_df.collect())


def generate_near_duplicates(rng, n_words, n_copies) -> list[str]:
    """Generate texts by randomly editing earlier ones, so some are only transitively connected."""
    versions = [split_words(generate_text(rng.random(), n_words))]
    for _ in range(n_copies):
        words = list(rng.choice(versions))
        for _ in range(rng.randint(0, 1 + n_words // 40)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [
                rng.choice([words[pos].upper(), f"x{pos}"])
            ]
        versions.append(words)
    return [" ".join(words) for words in versions]


@settings(max_examples=60, deadline=None)
@given(st.randoms(use_true_random=True), st.sampled_from(["0.3", "0.8", "0.9", "1"]))
def test_signature_tree_pruning_keeps_all_similar_pairs(rng, threshold):
    sizes = (1, 3, 16, 33, 65, 130)
    texts = [
        text
        for size in sizes
        for text in generate_near_duplicates(rng, size, rng.randrange(9))
    ]
    shingle_sets = ShingleSets(pa.array(texts), 2)
    batch = pa.record_batch(
        {**shingle_sets.signatures(), "shingles": shingle_sets.packed()}
    )
    tiles = Tiles(batch, np.zeros(len(texts), int), Fraction(threshold))
    pairs = {
        tuple(sorted(pair)) for a, b, _ in tiles.similar_pairs() for pair in zip(a, b)
    }
    assert (
        pairs
        == find_similar_pairs(
            [get_shingles(text, 2) for text in texts], Fraction(threshold)
        ).keys()
    )


@settings(max_examples=60, deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from(["0.3", "0.5", "0.55", "0.8", "0.9", "1"]),
)
def test_similar_sets_share_prefix_key_for_any_frequency_order(rng, threshold):
    n_words = rng.choice([3, 6, 12, 25])
    texts = [
        " ".join(f"w{n}" for n in range(n_words) if rng.random() < 0.85)
        for _ in range(60)
    ]
    frequencies = np.resize(
        np.array(rng.choices(range(3), k=997), np.uint8), 1 << CELL_BITS
    )
    prefix_keys = (
        ShingleSets(pa.array(texts), 1)
        .prefixes(frequencies, Fraction(threshold))
        .to_pylist()
    )
    for a, b in find_similar_pairs(
        [get_shingles(text, 1) for text in texts], Fraction(threshold)
    ):
        assert set(prefix_keys[a]) & set(prefix_keys[b])


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(3, "0.9", 2048), (5, "0.8", 8)]
)
def test_components_and_pairs_match_brute_force(spark, width, threshold, block):
    rng = random.Random(width)
    sizes = [(2, 5), (12, 8), (40, 70), (66, 20), (130, 40), (900, 6)]
    texts = [text for size in sizes for text in generate_near_duplicates(rng, *size)]
    texts += [
        f"{generate_text('banner', 60)} {generate_text(n, n % 25 + 1)}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    join = JaccardJoin(table(spark, rows), width, float(threshold), block_members=block)
    assert collect_result_counts(join.components()) == compute_expected_components(
        rows, width, Fraction(threshold)
    )

    shingle_sets = [get_shingles(text, width) for text in texts]
    representatives = {shingle_sets.index(shingles) for shingles in shingle_sets}
    pairs = find_similar_pairs(shingle_sets, Fraction(threshold))
    expected = [
        (*pair, similarity)
        for pair, similarity in pairs.items()
        if representatives.issuperset(pair)
    ]
    assert sorted(join.pairs().collect()) == expected


def test_star_shaped_component_is_found_without_pairwise_comparison(spark, monkeypatch):
    original = [f"w{n}" for n in range(60)]
    texts = [
        " ".join([*original, *(f"added{n}-{k}" for k in range(6))]) for n in range(1500)
    ]
    texts.insert(700, " ".join(original))
    monkeypatch.delattr(tiling, "_stray_tiles")
    join = JaccardJoin(table(spark, enumerate(texts)), width=1, threshold=0.9)
    assert {row.component_id for row in join.components().collect()} == {0}


def test_similarity_threshold_is_inclusive(spark):
    rows = [(n, " ".join(map(str, range(n)))) for n in (7, 8, 10)] + [
        (1, "É"),
        (2, "é"),
    ]
    join = JaccardJoin(table(spark, rows), width=1, threshold=0.875)
    assert sorted(row.doc_id for row in join.survivors().collect()) == [1, 2, 7, 10]


def test_edge_case_rows(odd_docs):
    join = JaccardJoin(odd_docs)
    assert collect_result_counts(join.components()) == compute_expected_components(
        make_edge_case_rows(), 5, Fraction("0.8")
    )
    deduped_rows = join.survivors().collect()
    assert Counter(row[:2] for row in deduped_rows) == Counter(
        set(make_edge_case_rows())
    )
    assert_preserves_conflicting_columns(deduped_rows)


def test_empty_table(no_docs):
    join = JaccardJoin(no_docs)
    assert join.components().collect() == join.pairs().collect() == []


def test_report_matches_brute_force(spark, samples, documents):
    expected = compute_expected_components(
        documents.select("doc_id", "text").collect(), 3, Fraction("0.9")
    )
    assert (
        collect_result_counts(queries.near_duplicate_groups(spark, samples)) == expected
    )
