"""Exact substring deduplication: remove all repeated passages of a minimum length from a corpus.

Shuffling a hash of every window would move more data than the corpus itself. Instead:

1. Recompression assigns each window an anchor, a high-level symbol shared by equal windows. Each
   row represents a span of about ten windows, and only spans that share an anchor are candidates.
2. If all spans with an anchor have the same content, all their windows are confirmed as duplicates.
3. The remaining (contested) spans are at the boundaries of duplicate passages. One span per
   distinct content is compared window by window, and windows that occur only once are kept.

Windows are considered equal if their 64-bit anchor and content hashes match. Spans are
pre-aggregated in batches, at most a few per task, so the task for an anchor receives one row per
batch for a passage, regardless of how many documents contain it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    greatest,
    lit,
    regexp_count,
    spark_partition_id,
    struct,
    when,
)

from lanewise.llm.arrays import (
    RollingHash,
    Words,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    returning_memory,
    run_offsets,
    slice_by_bytes,
)
from lanewise.llm.frames import (
    DOCUMENT_KEY,
    get_struct_fields,
    releasing_shuffles,
    unwrap_rows,
    wrap_rows_with_key,
)
from lanewise.llm.recompression import find_anchor_spans
from lanewise.llm.repeated_rows import split_unique_and_duplicates
from lanewise.scratch import materialize

WINDOW = 35
STRETCHES_PER_LOT = 1_000_000

_SPANS_SCHEMA = (
    "doc bigint, version bigint, start int, n_windows int, anchor bigint, content bigint, "
    "copies int, variant int, contested boolean"
)
_WINDOWS_SCHEMA = "doc bigint, version bigint, start int, anchor bigint, content bigint, copies bigint"
_REMOVAL_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, n_words: bigint>>"
)


def remove_duplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Words are split on ASCII whitespace and compared exactly; each is removed with its trailing
    whitespace. Adds `n_words` (before removal), `n_removed` and `removed_spans` (0-based word offsets).

    Texts that are null, empty or shorter than the window are unchanged. Each row is a separate
    document, even if its id is null or repeated, so duplicate rows all have their words removed.
    """
    if window < 1:
        raise ValueError("window must be positive")
    keyed_docs = wrap_rows_with_key(docs)
    with releasing_shuffles(docs.sparkSession):
        candidates = materialize(
            _filter_shared_anchors(_compute_anchor_spans(keyed_docs, window))
        )
    keyed_docs, duplicate_docs = split_unique_and_duplicates(keyed_docs)
    # Repartition once so that both joins below reuse the same shuffle of the texts.
    keyed_docs = keyed_docs.repartition(*DOCUMENT_KEY)
    distinct_docs = keyed_docs.unionByName(duplicate_docs.dropDuplicates(DOCUMENT_KEY))
    unique_windows = _filter_unique_windows(
        _windows(distinct_docs, _collect_contested_spans(candidates), window)
    )
    # Use collect_set because duplicate rows produce identical verdicts.
    verdicts = (
        candidates.select(*DOCUMENT_KEY, "start", "n_windows", lit(1).alias("vote"))
        .union(unique_windows.select(*DOCUMENT_KEY, "start", lit(1), lit(-1)))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "n_windows", "vote")).alias("verdicts"))
    )

    @arrow_udf(_REMOVAL_SCHEMA)
    @returning_memory
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, verdicts in batches:
            for row_slice in slice_by_bytes(texts):
                yield _remove_spans(texts[row_slice], verdicts[row_slice], window)

    keyed_docs = keyed_docs.join(verdicts.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    keyed_docs = keyed_docs.unionByName(
        duplicate_docs.withColumn("verdicts", _mark_all_windows_duplicate(window))
    )
    keyed_docs = keyed_docs.withColumn("cut", remove_spans_udf("row.text", "verdicts"))
    return unwrap_rows(keyed_docs, get_struct_fields(keyed_docs, "cut"))


def _mark_all_windows_duplicate(window: int) -> Column:
    """Build verdicts that flag every window as a duplicate, so duplicate rows can skip the join."""
    n_words = regexp_count("row.text", lit(r"\S+"))
    n_windows = greatest(n_words - window + 1, lit(0)).alias("n_windows")
    return array(struct(lit(0).alias("start"), n_windows, lit(1).alias("vote")))


def _compute_anchor_spans(keyed_docs: DataFrame, window: int) -> DataFrame:
    @returning_memory
    def compute_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for spans in (
            spans for batch in batches for spans in _iter_span_batches(batch, window)
        ):
            buffer.append(spans)
            if sum(map(len, buffer)) >= STRETCHES_PER_LOT:
                yield _preaggregate_spans(pa.concat_batches(buffer))
                buffer.clear()
        if buffer:
            yield _preaggregate_spans(pa.concat_batches(buffer))

    # Sort so that a retried task produces the same batches and picks the same representative spans.
    texts = keyed_docs.select(
        *DOCUMENT_KEY, col("row.text").alias("text")
    ).sortWithinPartitions(*DOCUMENT_KEY)
    return texts.mapInArrow(compute_spans, _SPANS_SCHEMA)


def _iter_span_batches(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    for row_slice in slice_by_bytes(batch["text"]):
        words = Words(batch["text"][row_slice])
        if words.counts.max() >= window:
            start, n_windows, anchor, content = find_anchor_spans(words, window)
            hashes = {
                "anchor": anchor.view(np.int64),
                "content": content.view(np.int64),
            }
            yield _build_position_batch(
                batch[row_slice], words, start, n_windows=n_windows, **hashes
            )


def _preaggregate_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Pick the first span per (anchor, content) as its representative, with the count in `copies`.

    The other spans are known duplicates: their anchor is set to null and adjacent ones are merged.
    `variant` indexes the distinct contents of each anchor within the batch.
    """
    start, n_windows, anchor, content = (
        column.to_numpy() for column in spans.columns[len(DOCUMENT_KEY) :]
    )
    order = np.lexsort((content, anchor))
    group_offsets = run_offsets(anchor[order], content[order])
    representatives = order[group_offsets[:-1]]
    n_variants = np.diff(run_offsets(anchor[representatives]))
    copies, variant, contested = np.zeros((3, len(start)), np.int32)
    copies[representatives] = np.diff(group_offsets)
    variant[representatives] = concat_ranges(0, n_variants)
    contested[representatives] = np.repeat(n_variants > 1, n_variants)

    is_duplicate = copies == 0
    extends_previous = (
        is_duplicate[1:] & is_duplicate[:-1] & (start[1:] == (start + n_windows)[:-1])
    )
    run_starts = np.flatnonzero(np.append(True, ~extends_previous))
    return pa.record_batch(
        {
            **{name: spans[name].take(run_starts) for name in (*DOCUMENT_KEY, "start")},
            "n_windows": np.add.reduceat(n_windows, run_starts).astype(np.int32),
            "anchor": pa.array(anchor[run_starts], mask=is_duplicate[run_starts]),
            "content": content[run_starts],
            "copies": copies[run_starts],
            "variant": variant[run_starts],
            "contested": contested[run_starts] > 0,
        }
    )


def _filter_shared_anchors(spans: DataFrame) -> DataFrame:
    """Keep spans whose anchor occurs more than once, setting `contested` if its contents differ."""
    # Only one row per batch and anchor needs the cross-batch aggregate. Salt the rest to avoid skew.
    needs_aggregation = col("anchor").isNotNull() & (col("variant") == 0)
    salt = when(
        ~needs_aggregation, F.hash(*DOCUMENT_KEY, "start", spark_partition_id())
    )
    anchor_window = Window.partitionBy("anchor", "salt")
    contested = F.max("contested").over(anchor_window) | (
        F.min("content").over(anchor_window) != F.max("content").over(anchor_window)
    )
    return (
        spans.withColumn("salt", salt)
        .withColumns(
            {"contested": contested, "total": F.sum("copies").over(anchor_window)}
        )
        .filter("anchor IS NULL OR contested OR total > 1")
        .drop("variant", "salt", "total")
    )


def _collect_contested_spans(candidates: DataFrame) -> DataFrame:
    """Pick one span per distinct content of each contested anchor, and group them by document."""
    representative = F.min(struct(*DOCUMENT_KEY, "start", "n_windows"))
    return (
        candidates.filter("anchor IS NOT NULL AND contested")
        .groupBy("anchor", "content")
        .agg(F.sum("copies").alias("copies"), representative.alias("example"))
        .select("anchor", "copies", "example.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_list(struct("start", "n_windows", "anchor", "copies")).alias(
                "stretches"
            )
        )
    )


def _windows(keyed_docs: DataFrame, contested: DataFrame, window: int) -> DataFrame:
    @returning_memory
    def explode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["row"].field("text")
            for row_slice in slice_by_bytes(texts):
                words = Words(texts[row_slice])
                span_start, n_windows, anchor, copies = _flatten_struct_lists(
                    batch["stretches"][row_slice], words
                )
                start = concat_ranges(span_start, n_windows)
                yield _build_position_batch(
                    batch[row_slice],
                    words,
                    start,
                    anchor=np.repeat(anchor, n_windows),
                    content=RollingHash(words.hashes())
                    .of(start, start + window)
                    .view(np.int64),
                    copies=np.repeat(copies, n_windows),
                )

    return keyed_docs.join(contested.hint("shuffle_hash"), DOCUMENT_KEY).mapInArrow(
        explode_spans, _WINDOWS_SCHEMA
    )


def _filter_unique_windows(windows: DataFrame) -> DataFrame:
    position_aggs = (F.max(name).alias(name) for name in (*DOCUMENT_KEY, "start"))
    window_counts = windows.groupBy("anchor", "content").agg(
        F.sum("copies").alias("n"), *position_aggs
    )
    return window_counts.filter("n = 1")


def _remove_spans(
    texts: pa.Array, verdicts: pa.ListArray, window: int
) -> pa.StructArray:
    words = Words(texts)
    start, n_windows, vote = _flatten_struct_lists(verdicts, words)
    votes = np.bincount(
        concat_ranges(start, n_windows), np.repeat(vote, n_windows), len(words.starts)
    )
    duplicates = np.flatnonzero(votes > 0)
    text_index = words.bounds.searchsorted(duplicates, "right") - 1
    run_ids = np.cumsum(np.diff(duplicates, prepend=0) > window)
    runs = run_offsets(text_index, run_ids)
    first = duplicates[runs[:-1]]
    stop = duplicates[runs[1:] - 1] + window
    text_index = text_index[runs[:-1]]
    span_offsets = text_index.searchsorted(np.arange(len(texts) + 1))

    next_word_start = np.append(words.starts, len(words.data))[stop]
    n_bytes = (
        np.minimum(next_word_start, words.byte_bounds[text_index + 1])
        - words.starts[first]
    )
    remaining = np.delete(words.data, concat_ranges(words.starts[first], n_bytes))
    deduped = to_binary_array(
        remaining, words.byte_bounds - lengths_to_offsets(n_bytes)[span_offsets]
    ).view(pa.string())
    removed_spans = [first - words.bounds[text_index], stop - first]
    columns = {
        "text": pc.if_else(texts.is_valid(), deduped, None),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(stop - first)[span_offsets]),
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays(removed_spans, ["start", "n_words"]),
            span_offsets,
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _build_position_batch(
    batch: pa.RecordBatch, words: Words, start: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build one row per `start`: the document key, the offset in that document, and `columns`."""
    text_index = words.bounds.searchsorted(start, "right") - 1
    key_columns = {name: batch[name].take(text_index) for name in DOCUMENT_KEY}
    word_offset = (start - words.bounds[text_index]).astype(np.int32)
    return pa.record_batch({**key_columns, "start": word_offset, **columns})


def _flatten_struct_lists(lists: pa.ListArray, words: Words) -> list[np.ndarray]:
    """Return one array per struct field, rebasing the first from per-text to `words` offsets."""
    start, *other_fields = (field.to_numpy() for field in lists.flatten().flatten())
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return [start + np.repeat(words.bounds[:-1], lengths), *other_fields]
