"""Least squares on two features, `z = intercept + slope_x * x + slope_y * y`, by mergeable QR.

With sums of squares, one extreme outlier would destroy the precision of all other readings.
Instead, each task reduces its points to an equivalent four-row QR factor, and factors are merged
by the same decomposition. Pivoting on the largest entry keeps each point's error relative to its
own magnitude (Cox and Higham, "Stability of Householder QR factorization for weighted least
squares problems", 1998).
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lit, spark_partition_id, udf

FACTORS_SCHEMA = {"label": "bigint", "n": "bigint", "factor": "array<double>"}

# Points within this relative tolerance of a straight line are treated as collinear.
_ROUNDING_TOLERANCE = 1e-12
_TASKS_PER_MERGE = 1000

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Factor:
    """QR factor that summarizes `n` points as four `rows` of (1, x, y, z).

    `shape` is the factor of the (1, x, y) rows, each normalized to magnitude 1 so that no point
    dominates the rank check.
    """

    n: int = 0
    rows: np.ndarray = field(default_factory=lambda: np.zeros((4, 4)))
    shape: np.ndarray = field(default_factory=lambda: np.zeros((3, 3)))

    @classmethod
    def of_points(cls, xyz: np.ndarray, copies: np.ndarray) -> Factor:
        rows = np.column_stack([np.ones(len(xyz)), xyz])
        scaled = rows[:, :3] / np.abs(rows[:, :3]).max(axis=1, keepdims=True)
        return cls(
            int(copies.sum()),
            _triangular_factor(rows * np.sqrt(copies)[:, None]),
            _triangular_factor(scaled),
        )

    @classmethod
    def unpack(cls, n: int, values: Sequence[float]) -> Factor:
        return cls(n, np.reshape(values[:16], (4, 4)), np.reshape(values[16:], (3, 3)))

    @classmethod
    def total(cls, factors: Iterable[Row]) -> Factor:
        return sum((cls.unpack(row.n, row.factor) for row in factors), cls())

    def pack(self) -> list[float]:
        return [*self.rows.ravel().tolist(), *self.shape.ravel().tolist()]

    def __add__(self, other: Factor) -> Factor:
        rows = np.vstack([self.rows, other.rows])
        shape = np.vstack([self.shape, other.shape])
        return Factor(
            self.n + other.n, _triangular_factor(rows), _triangular_factor(shape)
        )

    def is_unique(self) -> bool:
        """Return whether the fit is unique, i.e. the features are not collinear."""
        scales = np.abs(self.shape).max(axis=0)
        return bool(
            scales.all()
            and np.linalg.matrix_rank(self.shape / scales, rtol=_ROUNDING_TOLERANCE)
            == 3
        )

    def plane(self) -> tuple[float, ...]:
        """Return the best-fit (intercept, slope_x, slope_y), or one solution if it isn't unique."""
        if not self.is_unique():
            return tuple(
                np.linalg.lstsq(self.rows[:, :3], self.rows[:, 3], _ROUNDING_TOLERANCE)[
                    0
                ].tolist()
            )
        rows, pivots = _householder_triangularize(self.rows, n_pivots=3)
        weights = np.zeros(3)
        for row, column in reversed(list(zip(rows, pivots))):
            weights[column] = (row[3] - row[:3] @ weights) / row[column]
        return tuple(weights.tolist())

    def rmse(self, plane: Sequence[float]) -> float:
        """Return the root mean squared error of the given plane on these points."""
        return math.hypot(*(self.rows @ [*plane, -1.0])) / math.sqrt(self.n)


def compute_factors(
    points: DataFrame,
    x: str,
    y: str,
    z: str,
    label: Column | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Reduce finite points to `FACTORS_SCHEMA` rows: one overall, or one per integer `label`."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = defaultdict(Factor)
        for batch in batches:
            labels, weights, *xyz = (column.to_numpy() for column in batch.columns)
            order = np.argsort(labels, kind="stable")
            xyz = np.column_stack(xyz)
            for indices in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
                factors[int(labels[indices[0]])] += Factor.of_points(
                    xyz[indices], weights[indices]
                )
        for key, factor in factors.items():
            yield pa.record_batch(
                [[key], [factor.n], [factor.pack()]], list(FACTORS_SCHEMA)
            )

    columns = (lit(0) if label is None else label, col(copies) if copies else lit(1))
    per_task = points.select(
        *columns, *(col(name).cast("double") for name in (x, y, z))
    )
    per_task = per_task.mapInArrow(
        reduce_partition, "label bigint, n bigint, factor array<double>"
    )
    merge_group = floor(spark_partition_id() / _TASKS_PER_MERGE)
    partials = (
        per_task.withColumn("lot", merge_group)
        .groupBy("label", "lot")
        .agg(*merge_factors())
    )
    return partials.groupBy("label").agg(*merge_factors())


def merge_factors() -> list[Column]:
    """Return aggregate expressions that merge factor rows into a combined `n` and `factor`."""

    @udf("array<double>", useArrow=True)
    def merge(packed_factors):
        return sum(
            (Factor.unpack(0, values) for values in packed_factors), Factor()
        ).pack()

    return [F.sum("n").alias("n"), merge(collect_list("factor")).alias("factor")]


def _triangular_factor(rows: np.ndarray) -> np.ndarray:
    return _householder_triangularize(rows, rows.shape[1])[0]


def _householder_triangularize(
    rows: np.ndarray, n_pivots: int
) -> tuple[np.ndarray, list[int]]:
    """Run Householder QR on the first `n_pivots` columns; return the top rows and pivot columns."""
    columns = np.hstack([rows.T, np.zeros((rows.shape[1], n_pivots))]).copy()
    pivots = []
    for step in range(n_pivots):
        submatrix = columns[:, step:]
        column, row = divmod(
            int(np.abs(submatrix[:n_pivots]).argmax()), submatrix.shape[1]
        )
        if not submatrix[column, row]:
            break
        submatrix[:, [0, row]] = submatrix[:, [row, 0]]
        reflector = submatrix[column] / submatrix[column, 0]
        norm = math.sqrt((reflector * reflector).sum())
        reflector[0] += norm
        submatrix -= np.outer(
            (submatrix * (reflector / (norm * reflector[0]))).sum(axis=1), reflector
        )
        submatrix[column, 1:] = 0
        pivots.append(column)
    return columns[:, :n_pivots].T.copy(), pivots
