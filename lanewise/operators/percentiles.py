"""Exact percentiles per key, without loading all of a hot key's values into one task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr, when

from lanewise.functions.numeric import as_column
from lanewise.operators.ordering import add_running_totals
from lanewise.scratch import materialize_observing

VALUES_PER_TASK = 100_000


@dataclass(frozen=True)
class Histogram:
    """Materialized `rows` of (key, `value`, `weight`), with about `n_values` distinct values.

    Sensor values have low cardinality, so the histogram is usually small even for hot keys.
    """

    rows: DataFrame
    key: str
    n_values: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, value: Column | str, times: str = "1"
    ) -> Histogram:
        """Count the values for each key, weighting each row by the column `times`."""
        by_value = df.groupBy(key, as_column(value).alias("value"))
        counts, metrics = materialize_observing(
            by_value.agg(expr(f"sum({times}) AS weight")),
            approx_count_distinct("value").alias("n_values"),
        )
        return cls(counts, key, metrics["n_values"])

    def percentiles(self, **percents: int) -> DataFrame:
        """Return (key, `n`, *percents) using the nearest-rank method.

        Each percentile is the smallest value whose cumulative weight reaches that percentage of
        the total, so it is always an observed value. The comparison uses integer arithmetic.
        """
        cum_weight = col("reached")
        total_weight = col("reached_total")
        percentile_cols = (
            F.min(when(cum_weight * 100 >= total_weight * percent, col("value"))).alias(
                name
            )
            for name, percent in percents.items()
        )
        return (
            self._cumulative()
            .groupBy(self.key)
            .agg(F.sum("weight").alias("n"), *percentile_cols)
        )

    def _cumulative(self) -> DataFrame:
        if self.n_values > VALUES_PER_TASK:
            return add_running_totals(
                self.rows, [self.key], ["value"], {"reached": col("weight")}
            )
        window = Window.partitionBy(self.key)
        weight = F.sum("weight")
        return self.rows.withColumns(
            {
                "reached": weight.over(window.orderBy("value")),
                "reached_total": weight.over(window),
            }
        )
