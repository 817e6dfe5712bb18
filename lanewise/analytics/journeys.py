"""End-to-end street journey times, using each segment's travel time at the time of entry.

Summing segment times from a single slot would miss congestion that builds up during the journey.
Journeys are therefore simulated segment by segment, vectorized over all departures of a corridor.
A task holds only one segment's time series at a time, whose size is bounded by the date range.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from lanewise.functions.clock import SLOT, slot_start
from lanewise.operators.components import connected_components
from lanewise.operators.network import join_downstream_roads, road_edges
from lanewise.operators.readings import filter_valid_travel_time
from lanewise.operators.slots import slot_series
from lanewise.scratch import materialize

_CORRIDOR_SCHEMA = "first_report_id string, last_report_id string, n_segments bigint"

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def street_journey_times(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the journey time in `seconds` per corridor for a departure at each slot start.

    A corridor is a chain of two or more segments of one street without forks or merges. A segment's
    travel time in a slot is the mean of its readings, rounded up to whole seconds. Journeys with a
    missing travel time on any segment are omitted.
    """
    series = sort_array(collect_list(struct("slot", "seconds"))).alias("series")
    travel_times = (
        slot_series(filter_valid_travel_time(readings), "seconds")
        .groupBy("report_id")
        .agg(series)
    )
    return (
        _build_corridors(segments)
        .join(
            travel_times.select("report_id", "series.slot", "series.seconds"),
            "report_id",
            "left",
        )
        .repartition("first_report_id")
        .sortWithinPartitions("first_report_id", "position")
        .mapInPandas(
            _compute_journey_times,
            f"{_CORRIDOR_SCHEMA}, departed_at bigint, seconds double",
        )
        .withColumn("departed_at", slot_start("departed_at"))
    )


def _build_corridors(segments: DataFrame) -> DataFrame:
    """Return each `report_id` that belongs to a corridor, with its `position` in that corridor."""
    street_edges = road_edges(segments.where("street1 = street2")).select(
        "report_id", "street1", "src", "dst"
    )
    adjacency = join_downstream_roads(
        street_edges.distinct(), street_edges.distinct(), "street1"
    )
    adjacency = materialize(
        adjacency.selectExpr("upstream_id AS src", "downstream_id AS dst").distinct()
    )

    def filter_degree_one(key_col: str, neighbour_col: str) -> DataFrame:
        degrees = adjacency.groupBy(key_col).agg(
            F.min(neighbour_col).alias(neighbour_col), count("*").alias("n")
        )
        return degrees.where("n = 1").drop("n")

    links = filter_degree_one("src", "dst").join(
        filter_degree_one("dst", "src"), ["src", "dst"]
    )
    chains = connected_components(links.withColumn("area", col("src"))).toDF(
        "src", "chain"
    )
    schema = f"{_CORRIDOR_SCHEMA}, position bigint, report_id string"
    return (
        links.join(chains, "src")
        .groupBy("chain")
        .applyInPandas(_order_corridor_segments, schema)
    )


def _order_corridor_segments(links: pd.DataFrame) -> pd.DataFrame:
    """Return a corridor's segments in travel order. A cycle starts at its smallest key."""
    successors = dict(zip(links["src"], links["dst"]))
    chain = [min(successors.keys() - successors.values() or successors)]
    while successors.get(chain[-1], chain[0]) != chain[0]:
        chain.append(successors[chain[-1]])
    corridor = {
        "first_report_id": chain[0],
        "last_report_id": chain[-1],
        "n_segments": len(chain),
    }
    return pd.DataFrame({**corridor, "position": range(len(chain)), "report_id": chain})


def _compute_journey_times(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for segment in (row for batch in batches for row in batch.itertuples()):
        slots, seconds = (
            np.empty((2, 0))
            if segment.slot is None
            else (segment.slot, segment.seconds)
        )
        if segment.position == 0:
            departures, elapsed = slots, np.zeros(len(slots))
        entry_slots = departures + elapsed // SLOT
        has_travel_time = np.isin(entry_slots, slots)
        departures = departures[has_travel_time]
        elapsed = elapsed[has_travel_time] + np.ceil(
            seconds[slots.searchsorted(entry_slots[has_travel_time])]
        )
        if segment.position == segment.n_segments - 1 and len(departures):
            corridor = dict(zip(segment._fields, segment))
            corridor_cols = ("first_report_id", "last_report_id", "n_segments")
            journeys = {"departed_at": departures, "seconds": elapsed}
            yield pd.DataFrame(
                {name: corridor[name] for name in corridor_cols} | journeys
            )
