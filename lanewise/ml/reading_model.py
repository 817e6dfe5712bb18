"""The linear model that scores a reading by its travel time and speed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lanewise.functions.numeric import is_finite
from lanewise.ml.least_squares import Factor, compute_factors
from lanewise.sinks.table import Table

# Feature columns and their weights in the training label.
LABEL_WEIGHTS = {"avg_measured_time": 3.55, "avg_speed": 6.22}
FEATURES = tuple(LABEL_WEIGHTS)
TERMS = ("intercept", *FEATURES)
DECIMALS = 6

SAVED_MODEL_SCHEMA = {
    **dict.fromkeys(TERMS, "double"),
    "n": "bigint",
    "is_unique": "boolean",
}


def add_features_and_label(points: DataFrame) -> DataFrame:
    """Add the `features` vector and the `label` to rows with the two feature columns."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return assembler.transform(points).withColumn("label", _label())


def preview_training_rows(points: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return the first training rows in file order, with features, label and total row count.

    The counting pass also identifies the first files, so only those are read again.
    """
    counts = (
        points.groupBy("file_name")
        .count()
        .rollup("file_name")
        .agg(F.sum("count").alias("n"))
    )
    # The rollup's grand total has a null file name, so it sorts first.
    first_counts = counts.orderBy("file_name").take(1 + n_rows)
    n_total, last_file = (
        (first_counts[0].n, first_counts[-1].file_name) if first_counts else (0, "")
    )
    first_points = points.filter(col("file_name") <= last_file).orderBy(
        "file_name", "line_no"
    )
    return add_features_and_label(first_points.limit(n_rows)).select(
        "file_name",
        "line_no",
        vector_to_array(col("features")).alias("features"),
        "label",
        lit(n_total).cast("bigint").alias("n_total"),
    )


@dataclass(frozen=True)
class ReadingModel:
    """Linear model with one weight per entry in `TERMS`, fitted to `n` points.

    If the points are collinear, the weights are one of many solutions. If there are no points, the
    weights are None and all predictions are null.
    """

    weights: tuple[float | None, ...] = (None,) * len(TERMS)
    n: int = 0
    is_unique: bool = False

    @classmethod
    def fit(cls, points: DataFrame) -> ReadingModel:
        """Fit unregularized least squares with an intercept.

        Features must be finite. Each row is weighted by its `copies` count.
        """
        training = points.withColumn("label", _label())
        factor = Factor.total(
            compute_factors(training, *FEATURES, "label", copies="copies").collect()
        )
        return cls(factor.plane(), factor.n, factor.is_unique()) if factor.n else cls()

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ReadingModel:
        if not cls.is_saved(spark, model_dir):
            raise FileNotFoundError(f"no complete model in {model_dir}")
        *weights, n, is_unique = _model_table(spark, model_dir).read().first()
        return cls(tuple(weights), n, is_unique)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return _model_table(spark, model_dir).is_filled()

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the one-row table `model`, with the weights at full precision."""
        _model_table(spark, model_dir).overwrite(self._as_row(spark))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return (`term`, `estimate`, `n`) rows. Estimates are null unless the fit is unique."""
        terms = self._as_row(spark).unpivot(
            ["n", "is_unique"], list(TERMS), "term", "weight"
        )
        estimate = when(col("is_unique"), F.round("weight", DECIMALS))
        return terms.select("term", estimate.alias("estimate"), "n")

    def score(self, df: DataFrame) -> DataFrame:
        """Add `prediction` to a batch or a stream; it is null unless both features are finite."""
        prediction = when(is_finite(*FEATURES), F.round(self._value(), DECIMALS))
        return df.withColumn("prediction", prediction)

    def _value(self) -> Column:
        """Return the prediction as a column expression, to avoid building a vector per row."""
        intercept, *slopes = (lit(weight).cast("double") for weight in self.weights)
        return (
            sum(slope * col(feature) for slope, feature in zip(slopes, FEATURES))
            + intercept
        )

    def _as_row(self, spark: SparkSession) -> DataFrame:
        typed_values = zip(
            (*self.weights, self.n, self.is_unique), SAVED_MODEL_SCHEMA.values()
        )
        columns = (lit(value).cast(data_type) for value, data_type in typed_values)
        return (
            spark.range(0, 1, numPartitions=1)
            .select(*columns)
            .toDF(*SAVED_MODEL_SCHEMA)
        )


def _label() -> Column:
    time_term, speed_term = (
        weight * col(feature) for feature, weight in LABEL_WEIGHTS.items()
    )
    return time_term + speed_term


def _model_table(spark: SparkSession, model_dir: str) -> Table:
    return Table(spark, f"{model_dir}/model", SAVED_MODEL_SCHEMA)
