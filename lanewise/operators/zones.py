"""Spatial join of segments to the rectangular zones containing them, via a grid cell equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from lanewise.functions.geo import BoundingBox
from lanewise.functions.numeric import is_finite
from lanewise.schemas import COORDINATES

# Each zone is indexed on the finest grid where it is at most MAX_SPAN cells wide and high,
# which bounds the number of cells per zone regardless of its size.
CELL_DEGREES = (1 / 64, 1 / 8, 1.0, 8.0, 64.0)
MAX_SPAN = 8

_BOUNDS = ("lat_min", "lat_max", "lng_min", "lng_max")
_CELL_KEY = ["cell_degrees", "cell_row", "cell_col"]


def join_zones(segments: DataFrame, zones: DataFrame) -> DataFrame:
    """Join rows with segment coordinates to the `zone_id` of every zone containing both endpoints.

    A segment is tested only against the zones that cover the grid cell of its first endpoint.
    """
    segment_cells = (
        segments.filter(is_finite(*COORDINATES))
        .withColumn("cell_degrees", explode(lit(list(CELL_DEGREES))))
        .withColumns({"cell_row": _cell_index("lat1"), "cell_col": _cell_index("lng1")})
    )
    bbox = BoundingBox(*map(col, _BOUNDS))
    matched = segment_cells.join(_zone_cells(zones), _CELL_KEY).filter(
        bbox.holds_segment()
    )
    return matched.select(*segments.columns, "zone_id")


def _zone_cells(zones: DataFrame) -> DataFrame:
    # NaN sorts above every number and would pass as an upper bound; dropna removes NaN and null.
    valid = zones.dropna(subset=_BOUNDS).filter(
        "lat_min < lat_max AND lng_min < lng_max"
    )
    lat_min, lat_max, lng_min, lng_max = map(_clamp_coordinate, _BOUNDS)
    extent = greatest(lat_max - lat_min, lng_max - lng_min)
    candidate_sizes = (
        when(extent <= MAX_SPAN * degrees, degrees) for degrees in CELL_DEGREES
    )
    return (
        valid.select(
            "zone_id", *_BOUNDS, coalesce(*candidate_sizes).alias("cell_degrees")
        )
        .withColumn(
            "cell_row",
            explode(sequence(_cell_index("lat_min"), _cell_index("lat_max"))),
        )
        .withColumn(
            "cell_col",
            explode(sequence(_cell_index("lng_min"), _cell_index("lng_max"))),
        )
    )


def _clamp_coordinate(coordinate: str) -> Column:
    """Clamp out-of-range coordinates to the outermost cells, so they still get the exact test."""
    return least(greatest(coordinate, lit(-180.0)), lit(180.0))


def _cell_index(coordinate: str) -> Column:
    return floor(_clamp_coordinate(coordinate) / col("cell_degrees"))
