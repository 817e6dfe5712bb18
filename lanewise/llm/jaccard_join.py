"""Exact similarity self-join of a corpus, using the Jaccard similarity of word n-grams.

Similar pairs are found by a dual traversal of signature trees (see `signature_tree`). A single tree
over the corpus would prune nothing, as its upper bitmaps would be saturated, so many are built:

1. Documents with identical shingle sets are deduplicated into one equivalence class.
2. Classes are blocked on pairs of their rarest shingles; similar sets must share at least one pair.
   The trees over these groups need only bitmaps, and connect potentially similar classes into
   candidate groups.
3. Each class's shingles are shuffled once, to its candidate group's trees, for exact verification.

No step samples or truncates the data. Shingles are compared by their length and a 59-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
)

from lanewise.llm.arrays import returning_memory, slice_by_bytes
from lanewise.llm.frames import (
    DOCUMENT_KEY,
    releasing_shuffles,
    unwrap_rows,
    wrap_rows_with_key,
)
from lanewise.llm.repeated_rows import split_unique_and_duplicates
from lanewise.llm.shingles import CELL_BITS, ShingleSets
from lanewise.llm.tiling import MAX_BLOCK_SIZE, all_similarity_edges, spanning_edges
from lanewise.operators.components import connected_components
from lanewise.operators.skew import lookup_join
from lanewise.scratch import materialize, scratch_scope

SHINGLE_WIDTH = 5
JACCARD_THRESHOLD = 0.8

_DIGEST_COLUMNS = ["digest", "check"]
_COMMON_MIN_COUNT = 4
_ORDINARY_CELLS = 0.8


class JaccardJoin:
    """Matches documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Text is split into words on ASCII whitespace, with A to Z lower-cased. A text with fewer than
    `width` words forms a single shingle. A null or blank text has no shingles and no matches. Each
    row is a document, even if its id is null or duplicated. The constructor eagerly runs the search
    and materializes its output; `block_members` bounds task memory and does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WIDTH,
        threshold: float = JACCARD_THRESHOLD,
        block_members: int = MAX_BLOCK_SIZE,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._rows = wrap_rows_with_key(docs)
        unique_rows, duplicate_rows = split_unique_and_duplicates(self._rows)
        self._distinct_rows = unique_rows.unionByName(
            duplicate_rows.dropDuplicates(DOCUMENT_KEY)
        )
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._block_members = block_members
        with releasing_shuffles(docs.sparkSession), scratch_scope() as retain:
            signatures = materialize(self._signatures(self._commonness()))
            self._digests = retain(signatures.drop("lead", "bitmap", "prefix"))
            self._classes = retain(self._distinct_sets())
            self._neighbours = retain(
                self._with_shingles(self._neighbourhoods(signatures))
            )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each row.

        `component_id` is the minimum id in the row's connected component, and `class_id` is the
        minimum id with an identical shingle set. Both minimums ignore null ids.
        """
        return self._labelled().select(
            "doc_id", "n_shingles", "component_id", "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return all similar class pairs as (`class_id`, `other_id`, `similarity`), lower id first.

        Unlike `components`, the output is quadratic in the size of a near-duplicate cluster.
        """
        edges = materialize(
            all_similarity_edges(self._neighbours, self._threshold, self._block_members)
        )
        edges_with_ids = edges
        for endpoint in ("src", "dst"):
            ids = self._classes.selectExpr(
                f"node AS {endpoint}", f"least.doc_id AS {endpoint}_id"
            )
            edges_with_ids = lookup_join(edges_with_ids, ids, endpoint, like=edges)
        return edges_with_ids.selectExpr(
            "least(src_id, dst_id) AS class_id",
            "greatest(src_id, dst_id) AS other_id",
            "similarity",
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the lowest id per component (nulls last)."""
        duplicates = self._labelled().filter(
            "least.doc != doc OR least.version != version"
        )
        duplicates = duplicates.select(*DOCUMENT_KEY).distinct().hint("shuffle_hash")
        return unwrap_rows(
            self._distinct_rows.join(duplicates, DOCUMENT_KEY, "anti"), {}
        )

    def _over_sets(
        self,
        rows: DataFrame,
        compute_columns: Callable[[pa.RecordBatch, ShingleSets], dict],
        schema: str,
    ) -> DataFrame:
        """Shingle the `text` of each batch slice and return the output of `compute_columns`."""
        width = self._width

        @returning_memory
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"]):
                    sets = ShingleSets(batch["text"][row_slice], width)
                    yield pa.record_batch(
                        compute_columns(batch[row_slice].drop_columns("text"), sets)
                    )

        return rows.mapInArrow(process_batches, schema)

    def _commonness(self) -> np.ndarray:
        """Build a fixed-size frequency table that ranks boilerplate after other shingles.

        Scans all documents, but counts a shingle only in slices where it occurs more than once. The
        ranking only keeps groups small: any table produces the same matches.
        """

        def count_repeated_shingles(_: pa.RecordBatch, sets: ShingleSets) -> dict:
            shingles, counts = np.unique(sets.values.view(np.int64), return_counts=True)
            return {"shingle": shingles[counts > 1], "n": counts[counts > 1]}

        texts = self._rows.select(col("row.text").alias("text"))
        tiers = (
            self._over_sets(texts, count_repeated_shingles, "shingle bigint, n bigint")
            .groupBy("shingle")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") >= _COMMON_MIN_COUNT)
            .groupBy(pmod("shingle", lit(1 << CELL_BITS)).cast("int").alias("cell"))
            .agg(log2(F.max("n")).cast("tinyint").alias("tier"))
            .toArrow()
        )
        table = np.zeros(1 << CELL_BITS, np.uint8)
        table[tiers["cell"].to_numpy()] = tiers["tier"].to_numpy()
        # In a large corpus every hash bucket has a frequent shingle, so rank only the outliers.
        return np.maximum(table, np.quantile(table, _ORDINARY_CELLS, method="lower"))

    def _signatures(self, frequency_table: np.ndarray) -> DataFrame:
        broadcast_table = self._rows.sparkSession.sparkContext.broadcast(
            frequency_table
        )
        threshold = self._threshold

        def compute_signatures(batch: pa.RecordBatch, sets: ShingleSets) -> dict:
            return {
                **dict(zip(batch.column_names, batch.columns)),
                **dict(zip(_DIGEST_COLUMNS, sets.digests())),
                **sets.signatures(),
                "prefix": sets.prefixes(broadcast_table.value, threshold),
            }

        return self._over_sets(
            self._rows.selectExpr(
                *DOCUMENT_KEY, "bigint(row.doc_id) AS doc_id", "row.text AS text"
            ),
            compute_signatures,
            "doc bigint, version bigint, doc_id bigint, digest bigint, `check` bigint, "
            "size bigint, lead bigint, bitmap binary, prefix array<bigint>",
        ).withColumn("node", monotonically_increasing_id())

    def _distinct_sets(self) -> DataFrame:
        """Return each distinct non-empty set, with its minimum row (`least`) as representative."""
        sort_key = struct(
            isnull("doc_id").alias("nameless"), "doc_id", *DOCUMENT_KEY, "node"
        )
        return (
            self._digests.filter("size > 0")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(F.min(sort_key).alias("least"))
            .select("*", "least.doc", "least.version", "least.node")
        )

    def _neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Return (`node`, `group`) for classes with a candidate match after bitmap filtering."""
        postings = signatures.select("node", explode("prefix").alias("key"))
        # Near-duplicates share most of their blocking keys. Merging groups with the same minimum
        # node shuffles each bitmap to a few groups instead of hundreds.
        groups = postings.groupBy("key").agg(
            F.min("node").alias("group"), count("*").alias("n")
        )
        groups = materialize(groups.filter("n > 1").drop("n"))
        grouped = (
            lookup_join(postings, groups, "key").select("group", "node").distinct()
        )
        bitmaps = signatures.select("node", "size", "lead", "bitmap")
        members = materialize(
            grouped.join(self._classes, "node", "semi").join(bitmaps, "node")
        )
        return _components(
            spanning_edges(members, self._threshold, self._block_members)
        )

    def _with_shingles(self, candidate_groups: DataFrame) -> DataFrame:
        def build_shingle_columns(batch: pa.RecordBatch, sets: ShingleSets) -> dict:
            return {
                "group": batch["group"],
                "node": batch["node"],
                **sets.signatures(),
                "shingles": sets.packed(),
            }

        candidates = candidate_groups.join(
            self._classes.select("node", *DOCUMENT_KEY), "node"
        )
        texts = self._distinct_rows.join(candidates.hint("shuffle_hash"), DOCUMENT_KEY)
        return self._over_sets(
            texts.select("group", "node", col("row.text").alias("text")),
            build_shingle_columns,
            "`group` bigint, node bigint, size bigint, lead bigint, bitmap binary, shingles binary",
        )

    def _labelled(self) -> DataFrame:
        edges = spanning_edges(self._neighbours, self._threshold, self._block_members)
        members = materialize(
            _components(edges).join(self._classes.select("node", "least"), "node")
        )
        representatives = materialize(
            members.groupBy("group").agg(F.min("least").alias("leader"))
        )
        node_representatives = lookup_join(members, representatives, "group").select(
            "node", "leader"
        )
        classes = self._classes.join(node_representatives, "node", "left").select(
            _hex_digest(),
            col("least.doc_id").alias("class_id"),
            coalesce("leader", "least").alias("least"),
        )
        rows = self._digests.select(
            *DOCUMENT_KEY, "doc_id", col("size").alias("n_shingles"), _hex_digest()
        )
        return lookup_join(rows, materialize(classes), "digest", "left").withColumns(
            {
                "component_id": coalesce("least.doc_id", "doc_id"),
                "class_id": coalesce("class_id", "doc_id"),
            }
        )


def _hex_digest() -> Column:
    return concat_ws(":", *map(F.hex, _DIGEST_COLUMNS)).alias("digest")


def _components(similarity_edges: DataFrame) -> DataFrame:
    edges = similarity_edges.selectExpr(
        "string(src) AS src", "string(dst) AS dst", "src AS area"
    )
    labels = connected_components(edges)
    return labels.selectExpr("bigint(node) AS node", "bigint(component) AS group")
