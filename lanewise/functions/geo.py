"""Geometry for segment rows with endpoints (`lat1`, `lng1`) and (`lat2`, `lng2`) in degrees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    concat_ws,
    cos,
    least,
    lit,
    radians,
    sin,
    split,
    sqrt,
    when,
)

from lanewise.functions.numeric import is_finite

EARTH_RADIUS_METRES = 6_371_000.0


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box. Defaults to the area covered by the standard report."""

    lat_min: float | Column = 56.0
    lat_max: float | Column = 57.0
    lng_min: float | Column = 10.0
    lng_max: float | Column = 11.0

    def holds_segment(self) -> Column:
        """Return whether both endpoints are strictly inside. Null coordinates count as outside."""
        return coalesce(self._holds_end(1) & self._holds_end(2), lit(False))

    def _holds_end(self, endpoint: int) -> Column:
        lat = col(f"lat{endpoint}")
        lng = col(f"lng{endpoint}")
        in_lat_range = (lat > self.lat_min) & (lat < self.lat_max)
        return in_lat_range & (lng > self.lng_min) & (lng < self.lng_max)


def has_valid_coordinates() -> Column:
    """Return whether all four coordinates are non-null and in range."""
    valid_latitudes = col("lat1").between(-90, 90) & col("lat2").between(-90, 90)
    valid_longitudes = col("lng1").between(-180, 180) & col("lng2").between(-180, 180)
    return coalesce(valid_latitudes & valid_longitudes, lit(False))


def haversine_metres() -> Column:
    """Compute the great-circle distance between the endpoints using the haversine formula."""
    sin_half_dlat = sin(radians(col("lat2") - col("lat1")) / 2)
    sin_half_dlng = sin(radians(col("lng2") - col("lng1")) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians("lat1")) * cos(radians("lat2")) * sin_half_dlng**2
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))


def point_key(endpoint: int) -> Column:
    """Return a string join key for endpoint 1 or 2, or null unless both coordinates are finite."""
    lat = col(f"lat{endpoint}")
    lng = col(f"lng{endpoint}")
    # Adding zero normalises -0.0 to 0.0, so both produce the same key.
    return when(is_finite(lat, lng), concat_ws(",", lat + 0.0, lng + 0.0))


def point_coordinates(key: Column | str) -> list[Column]:
    """Parse a point key back into its exact `lat` and `lng` values."""
    parts = split(key, ",")
    return [parts[0].cast("double").alias("lat"), parts[1].cast("double").alias("lng")]
