"""Mean, minimum and maximum of the three measures, computed from mergeable partial aggregates.

Readings are summarised per segment before any metadata join. The map-side combine reduces even a
hot segment to one row per task, so all later joins have small inputs. Incremental and streaming
jobs store and update the same summaries.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

MEASURES = {"time": "avg_measured_time", "speed": "avg_speed", "count": "vehicle_count"}
STATS = ("avg", "min", "max")

_SUMMARY_PARTS = {"n": "bigint", "sum": "double", "low": "double", "high": "double"}
SUMMARY_SCHEMA = {
    "n": "bigint",
    **{
        f"{measure}_{part}": dtype
        for measure in MEASURES
        for part, dtype in _SUMMARY_PARTS.items()
    },
}
STATISTICS_SCHEMA = {
    f"{measure}_{stat}": "double" for measure in MEASURES for stat in STATS
}


@dataclass(frozen=True)
class ReportingConvention:
    """Reporting rules: a cap on minima, a floor on maxima and a default mean for empty groups."""

    cap: float | None = None
    floor: float | None = None
    empty_mean: float | None = None


# Report consumers expect minima of at most 500 and maxima of at least 0. They also expect the
# streaming job to report a mean of 0 when there are no values.
REPORT_CONVENTION = ReportingConvention(cap=500.0, floor=0.0)
STREAM_REPORT_CONVENTION = ReportingConvention(cap=500.0, floor=0.0, empty_mean=0.0)
UNCAPPED_CONVENTION = ReportingConvention()


def summarize_readings(finite_only: bool = False) -> list[Column]:
    """Return aggregates that reduce a group of readings to a `SUMMARY_SCHEMA` row.

    Nulls are ignored. NaN propagates to the mean but is excluded from the minimum and maximum.
    With `finite_only`, NaN and infinite values are ignored entirely.
    """
    exprs = ["count(*) AS n"]
    for measure, source in MEASURES.items():
        value = f"double({source})"
        if finite_only:
            value = f"if(abs({value}) < double('inf'), {value}, NULL)"
        exprs += [
            f"count({value}) AS {measure}_n",
            f"sum({value}) AS {measure}_sum",
            f"min(nanvl({value}, NULL)) AS {measure}_low",
            f"max(nanvl({value}, NULL)) AS {measure}_high",
        ]
    return [F.expr(expr) for expr in exprs]


def reading_as_summary() -> list[Column]:
    """Return non-aggregate columns that project a single reading to `SUMMARY_SCHEMA`."""
    exprs = ["1L AS n"]
    for measure, source in MEASURES.items():
        exprs += [
            f"bigint({source} IS NOT NULL) AS {measure}_n",
            f"double({source}) AS {measure}_sum",
            f"nanvl(double({source}), NULL) AS {measure}_low",
            f"nanvl(double({source}), NULL) AS {measure}_high",
        ]
    return [F.expr(expr) for expr in exprs]


def merge_summaries(weight_col: str = "1") -> list[Column]:
    """Return aggregates that merge a group of summaries, weighting each by `weight_col`."""
    exprs = [f"coalesce(sum(n * {weight_col}), 0) AS n"]
    for measure in MEASURES:
        exprs += [
            f"sum({measure}_n * {weight_col}) AS {measure}_n",
            f"sum({measure}_sum * {weight_col}) AS {measure}_sum",
            f"min({measure}_low) AS {measure}_low",
            f"max({measure}_high) AS {measure}_high",
        ]
    return [F.expr(expr) for expr in exprs]


def finalize_statistics(
    convention: ReportingConvention = REPORT_CONVENTION,
) -> list[Column]:
    """Return the nine `STATISTICS_SCHEMA` columns computed from a summary row."""
    cap, floor, empty_mean = (
        "NULL" if value is None else f"double('{value}')"
        for value in astuple(convention)
    )
    exprs = []
    for measure in MEASURES:
        exprs += [
            f"coalesce(try_divide({measure}_sum, {measure}_n), {empty_mean}) AS {measure}_avg",
            f"least({measure}_low, {cap}) AS {measure}_min",
            f"greatest({measure}_high, {floor}) AS {measure}_max",
        ]
    return [F.expr(expr) for expr in exprs]


def with_empty_summary(summaries: DataFrame, **group_key: str) -> DataFrame:
    """Append an empty summary so that `group_key` is reported even if it has no readings."""
    key_cols = (lit(value).alias(name) for name, value in group_key.items())
    empty_summary = summaries.sparkSession.range(0, 1, numPartitions=1).select(
        *key_cols
    )
    return summaries.unionByName(empty_summary, allowMissingColumns=True)
