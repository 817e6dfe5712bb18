"""Map segments to their locations: streets, cities and bounding boxes.

The segment register may contain duplicate keys, and each duplicate row counts every reading for
that key. Duplicates are collapsed into one row with a `copies` count that later weights the totals,
which avoids join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when


def street_name() -> Column:
    """Return a segment's street if both endpoints are on the same street, otherwise null."""
    return when(col("street1") == col("street2"), col("street1"))


def city_name() -> Column:
    """Return a segment's city if both endpoints are in the same city, otherwise null."""
    return when(col("city1") == col("city2"), col("city1"))


def segments_by(segments: DataFrame, **labels: Column) -> DataFrame:
    """Return (`report_id`, *labels, `copies`) for segments whose labels are all non-null."""
    labelled = segments.select(
        "report_id", *(label.alias(name) for name, label in labels.items())
    )
    return (
        labelled.dropna().groupBy("report_id", *labels).agg(count("*").alias("copies"))
    )


def segment_cities(segments: DataFrame) -> DataFrame:
    return segments_by(segments, city=city_name())


def segment_streets(segments: DataFrame) -> DataFrame:
    """Label segments with both city and street, since street names repeat across cities."""
    return segments_by(segments, city=city_name(), street=street_name())


def segment_places(segments: DataFrame, **extra_scopes: Column) -> DataFrame:
    """Unpivot to (`report_id`, `scope`, `name`, `copies`), so one aggregation covers all scopes.

    The scopes are `street`, `city` and any `extra_scopes`. Each extra scope is an expression for
    the place name, which is null for segments outside that scope.
    """
    scopes = {"street": street_name(), "city": city_name(), **extra_scopes}
    place_structs = [
        struct(lit(scope).alias("scope"), name.alias("name"))
        for scope, name in scopes.items()
    ]
    unpivoted = segments.select("report_id", inline(array(*place_structs)))
    return segments_by(unpivoted, scope=col("scope"), name=col("name"))


def total_over_copies(column: str) -> Column:
    """Return an aggregate that sums a per-segment total, weighted by its register row count."""
    return F.sum(col(column) * col("copies"))
