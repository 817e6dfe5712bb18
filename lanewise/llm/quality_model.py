"""Document-level quality classifier: logistic regression on surface features of the full text.

The features are character-class bigram frequencies and word repetition rates. They need no
vocabulary, so a few thousand labels are enough for all languages in a corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from lanewise.llm.arrays import (
    Words,
    to_list_array,
    mix64,
    parent_indices,
    returning_memory,
    run_offsets,
    slice_by_bytes,
)

MAX_LABELLED = 20_000

# Non-ASCII bytes count as lowercase letters. Control characters form a separate class.
_CHAR_CLASSES = (
    string.ascii_lowercase + "".join(map(chr, range(0x80, 0x100))),
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    "!?",
    ",;:'\"()-",
    "|<>/\\=[]{}_",
    "#*$%&@^~+`",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_N_FEATURES = _N_CHAR_CLASSES**2 + 3
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. `prior_logit` is the log odds of a good document in the training set."""

    weights: np.ndarray
    intercept: float
    prior_logit: float

    def evidence(self, text: Column | str) -> Column:
        """Return a text's log-likelihood ratio of good versus bad. Null is treated as empty."""
        weights = self.weights
        bias = self.intercept - self.prior_logit

        @arrow_udf("double")
        @returning_memory
        def log_likelihood_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for features in _feature_blocks(batches):
                yield pa.array((features * weights).sum(axis=1) + bias)

        return log_likelihood_ratio(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    l2_penalty: float = 0.01,
) -> QualityModel:
    """Fit the model on the documents that appear in `labels` (`doc_id`, `quality` 0 or 1).

    Samples at most `max_labelled` documents by id hash, which bounds the data that is broadcast and
    collected. Labels containing a null are ignored. If either class has no examples, the model
    gives every text an evidence of 0.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality") > 0).alias("is_good")
    ).dropna()
    sort_keys = [xxhash64("doc_id"), col("is_good")]
    sample = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*sort_keys)
        .limit(max_labelled)
    )

    @arrow_udf("array<float>")
    @returning_memory
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _feature_blocks(batches):
            yield to_list_array(block.ravel(), _N_FEATURES * np.arange(len(block) + 1))

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "is_good", featurize("text").alias("features"))
        .orderBy(*sort_keys, "features")
        .limit(max_labelled)
        .toArrow()
    )
    is_good = examples["is_good"].to_numpy()
    if is_good.all() or not is_good.any():
        return QualityModel(np.zeros(_N_FEATURES), 0.0, 0.0)
    features = examples["features"].combine_chunks().flatten().to_numpy()
    *weights, intercept = _fit_logistic_regression(
        features.reshape(-1, _N_FEATURES), is_good, l2_penalty
    )
    prior_logit = float(np.log(is_good.sum() / (~is_good).sum()))
    return QualityModel(np.array(weights), float(intercept), prior_logit)


def _feature_blocks(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    byte_to_class = np.full(256, len(_CHAR_CLASSES), np.uint8)
    for class_id, characters in enumerate(_CHAR_CLASSES):
        byte_to_class[list(map(ord, characters))] = class_id
    for texts in batches:
        for row_slice in slice_by_bytes(texts):
            yield _extract_features(Words(texts[row_slice]), byte_to_class)


def _extract_features(words: Words, byte_to_class: np.ndarray) -> np.ndarray:
    """Return bigram and repetition rates, square-rooted to stabilize their variance."""
    class_ids = byte_to_class.take(words.data)
    class_bigrams = class_ids[:-1] * _N_CHAR_CLASSES + class_ids[1:]
    offsets = words.byte_bounds.tolist()
    counts = np.array(
        [
            np.bincount(
                class_bigrams[start : max(start, stop - 1)],
                minlength=_N_CHAR_CLASSES**2,
            )
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
    bigram_rates = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    text_ids = parent_indices(words.bounds)
    hashes = words.hashes()
    same_text = text_ids[1:] == text_ids[:-1]
    adjacent_repeats = np.bincount(
        text_ids[1:][same_text & (hashes[1:] == hashes[:-1])], minlength=len(counts)
    )
    word_repeats = _count_repeated_hashes(text_ids, hashes, len(counts))
    word_bigrams = mix64(hashes[:-1]) + hashes[1:]
    bigram_repeats = _count_repeated_hashes(
        text_ids[1:][same_text], word_bigrams[same_text], len(counts)
    )
    repeat_rates = np.stack(
        [adjacent_repeats, word_repeats, bigram_repeats]
    ) / np.maximum(words.counts, 1)
    return np.sqrt(np.hstack([bigram_rates, repeat_rates.T]), dtype=np.float32)


def _count_repeated_hashes(
    text_ids: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    keys = np.sort(text_ids << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(np.delete(keys, run_offsets(keys)[:-1]) >> 40, minlength=n_texts)


def _fit_logistic_regression(
    features: np.ndarray, is_good: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit by Newton's method with step halving. Return the weights followed by the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    signs = np.where(is_good, 1.0, -1.0)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signs * (design @ weights)).sum()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - is_good) + l2_penalty * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while gradient @ step > _TOLERANCE and loss(weights - step) >= loss(weights):
            step /= 2
        if gradient @ step <= _TOLERANCE:
            return weights
        weights -= step
