"""Snap nearby segment endpoints to a common junction.

Points are converted to 3D Cartesian coordinates to avoid special cases at the poles and the date
line, then partitioned into cubic tiles that overlap by the snapping distance. Each task links the
points in a tile, and connected components merge clusters across tiles. Within a tile, points are
bucketed into grid cells small enough that all points in a cell are within snapping distance, which
avoids pairwise comparisons in dense clusters.
"""

from __future__ import annotations

import math
import sys
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    lit,
    radians,
    sequence,
    sin,
    struct,
)

from lanewise.functions.geo import EARTH_RADIUS_METRES, point_coordinates, point_key
from lanewise.operators.components import connected_components
from lanewise.operators.network import segment_points
from lanewise.operators.skew import lookup_join
from lanewise.schemas import SEGMENTS_SCHEMA
from lanewise.scratch import materialize

SNAP_METRES = 50.0
SNAPPED_SEGMENTS = {**SEGMENTS_SCHEMA, "n_moved": "int"}

_SNAP_RADII_PER_TILE = 100
_CELLS_PER_SNAP_RADIUS = 1.75
_AXES = ["x", "y", "z"]
_FORWARD_CELL_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def snap_endpoints(segments: DataFrame, metres: float = SNAP_METRES) -> DataFrame:
    """Snap each register row's endpoints to their junctions, counting moved ones in `n_moved`.

    A junction is a cluster of points transitively linked by distances of at most `metres`. It is
    located at the point with the most segment keys, with ties broken by the smallest coordinates.
    Endpoints with missing or out-of-range coordinates are left unchanged.
    """
    points = materialize(
        segment_points(segments)
        .groupBy("point")
        .agg(count("*").alias("n_keys"), *point_coordinates("point"))
        .where("abs(lat) <= 90 AND abs(lng) <= 180")
    )
    members = materialize(
        connected_components(_build_proximity_edges(points, metres)).toDF(
            "point", "junction"
        )
    )
    members = members.join(points, "point")
    snap_target = F.min(struct(-col("n_keys"), "lat", "lng", "point")).alias("target")
    snap_lookup = lookup_join(
        members, materialize(members.groupBy("junction").agg(snap_target)), "junction"
    )
    snap_lookup = snap_lookup.where("point != target.point").select(
        "point", "target.lat", "target.lng"
    )
    snap_lookup = materialize(snap_lookup)

    snapped = segments.withColumn("n_moved", lit(0))
    for endpoint in (1, 2):
        join_keys = segments.select(point_key(endpoint).alias("point"))
        snapped = lookup_join(
            snapped.withColumn("point", point_key(endpoint)),
            snap_lookup,
            "point",
            "left",
            join_keys,
        )
        updates = {
            f"{axis}{endpoint}": coalesce(axis, f"{axis}{endpoint}")
            for axis in ("lat", "lng")
        }
        updates["n_moved"] = col("n_moved") + col("lat").isNotNull().cast("int")
        snapped = snapped.withColumns(updates).select(*SNAPPED_SEGMENTS)
    return snapped


def _build_proximity_edges(points: DataFrame, metres: float) -> DataFrame:
    """Build a sparse edge list with the same connectivity as linking all pairs within `metres`."""
    chord = 2 * EARTH_RADIUS_METRES * math.sin(metres / 2 / EARTH_RADIUS_METRES)
    # All distances below are in units of this chord length.
    radius = EARTH_RADIUS_METRES / chord
    lat = radians("lat")
    lng = radians("lng")
    unit_vector = (cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat))
    points_3d = points.select(
        "point",
        *((radius * coord).alias(axis) for axis, coord in zip(_AXES, unit_vector)),
    )
    for axis in _AXES:
        first_tile, last_tile = (
            floor((col(axis) + margin) / _SNAP_RADII_PER_TILE) for margin in (0, 1.001)
        )
        points_3d = points_3d.withColumn(
            f"tile_{axis}", explode(sequence(first_tile, last_tile))
        )
    tiles = points_3d.groupBy(*(f"tile_{axis}" for axis in _AXES))
    return tiles.applyInPandas(_build_tile_edges, "src string, dst string").selectExpr(
        "*", "src AS area"
    )


def _build_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
    point_keys = tile["point"].tolist()
    coords = tile[_AXES].to_numpy()
    cells = {}
    for row, cell in enumerate(
        np.floor(coords * _CELLS_PER_SNAP_RADIUS).astype(int).tolist()
    ):
        cells.setdefault(tuple(cell), []).append(row)
    edges = []
    for (x, y, z), cell_rows in cells.items():
        neighbour_cells = filter(
            None,
            (cells.get((x + i, y + j, z + k)) for i, j, k in _FORWARD_CELL_OFFSETS),
        )
        linked_rows = [
            rows[0]
            for rows in neighbour_cells
            if _has_nearby_pair(coords[cell_rows], coords[rows])
        ]
        edges += [
            (point_keys[cell_rows[0]], point_keys[row])
            for row in cell_rows[1:] + linked_rows
        ]
    return pd.DataFrame(edges, columns=["src", "dst"])


def _has_nearby_pair(left: np.ndarray, right: np.ndarray) -> bool:
    """Return whether any point in `left` is within unit distance of a point in `right`.

    Recursively bisects the larger set, pruning when the bounding boxes are too far apart.
    """
    gaps = np.maximum(
        left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)
    )
    if np.linalg.norm(gaps.clip(min=0)) > 1:
        return False
    smaller, larger = sorted((left, right), key=len)
    if len(larger) == 1:
        return True
    sorted_points = larger[larger[:, np.ptp(larger, axis=0).argmax()].argsort()]
    return any(
        _has_nearby_pair(half, smaller) for half in np.array_split(sorted_points, 2)
    )
