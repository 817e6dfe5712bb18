"""Sensor and archive data quality checks: outages, stuck values, outliers and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lead,
    lit,
    sqrt,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from lanewise.functions.clock import MINUTE, SLOT, interval_start, seconds_between
from lanewise.functions.numeric import is_finite
from lanewise.operators.percentiles import Histogram
from lanewise.operators.readings import having, filter_valid_speed, filter_with_vehicles
from lanewise.operators.skew import (
    SAMPLE_FRACTION,
    find_oversized_keys,
    lookup_join,
    task_count,
)
from lanewise.operators.summaries import MEASURES
from lanewise.operators.timelines import (
    RUN_CHUNK_SECONDS,
    collapse_state_runs,
    bucket_into_spans,
)
from lanewise.schemas import READINGS_SCHEMA
from lanewise.scratch import materialize

DISTINCT_READINGS = {**READINGS_SCHEMA, "n_copies": "bigint", "n_versions": "bigint"}

ROWS_PER_ID = 1_000_000
_MAX_SKEWED_IDS = 1000
# During a sort, state rows take about 10x the Parquet size of their source readings.
STORED_BYTES_PER_TASK = 4 * 1024 * 1024


def sensor_outages(readings: DataFrame, gap_seconds: int = 10 * MINUTE) -> DataFrame:
    """Return the count and duration of reporting gaps over `gap_seconds` for each segment."""
    segment_window = Window.partitionBy("report_id").orderBy("first_at")
    gap = seconds_between("last_at", "next_at")
    outage_seconds = when(gap > gap_seconds, gap)
    longest_outage = F.min(when(gap > gap_seconds, struct(-gap, "last_at", "next_at")))
    return (
        bucket_into_spans(
            having(readings, "report_id"), ["report_id"], "measured_at", gap_seconds
        )
        .withColumn("next_at", lead("first_at").over(segment_window))
        .groupBy("report_id")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            count(outage_seconds).alias("n_outages"),
            coalesce(F.sum(outage_seconds.cast("bigint")), lit(0)).alias(
                "outage_seconds"
            ),
            longest_outage.last_at.alias("longest_from"),
            longest_outage.next_at.alias("longest_to"),
        )
    )


def stuck_sensor_runs(readings: DataFrame, min_length: int = 6) -> DataFrame:
    """Find runs of at least `min_length` timestamps where a device repeats all three measures.

    A timestamp with an invalid measure, no vehicles or conflicting readings ends a run.
    """
    is_consistent = (count("state") == count("*")) & (F.min("state") == F.max("state"))
    runs = collapse_state_runs(
        _device_states(readings),
        "device_id",
        min_length,
        n_tasks=task_count(readings, STORED_BYTES_PER_TASK),
        combine=when(is_consistent, F.min("state")),
    )
    return having(runs, "state").select(
        "device_id",
        col("first_at").alias("started_at"),
        col("last_at").alias("ended_at"),
        "n",
        "state.*",
    )


def _device_states(readings: DataFrame) -> DataFrame:
    """Return (`device_id`, `at`, `state`) rows: the three measures, or null if they end a run.

    Duplicate timestamps are rare, so pre-aggregating them would buffer whole input splits for no
    gain. It is only done for skewed (device, time chunk) keys that are too large for one task.
    """
    is_valid = is_finite("avg_measured_time", "avg_speed") & (col("vehicle_count") > 0)
    chunked = having(readings, "device_id", "measured_at").withColumns(
        {
            "at": col("measured_at"),
            "chunk": xxhash64(
                "device_id", interval_start("measured_at", RUN_CHUNK_SECONDS)
            ),
        }
    )
    hot_keys = find_oversized_keys(
        chunked.select("chunk").sample(SAMPLE_FRACTION, seed=0), "chunk"
    )
    is_skewed = col("chunk").isin(hot_keys)
    state = when(is_valid, struct(*MEASURES.values())).alias("state")
    unskewed = chunked.filter(~is_skewed).select("device_id", "at", state)
    if not hot_keys:
        return unskewed
    is_consistent = count_if(is_valid) == count("*")
    for measure in MEASURES.values():
        is_consistent &= F.min(measure) == F.max(measure)
    values = struct(*(F.min(measure).alias(measure) for measure in MEASURES.values()))
    by_timestamp = chunked.filter(is_skewed).groupBy("device_id", "at")
    return unskewed.unionByName(
        by_timestamp.agg(when(is_consistent, values).alias("state"))
    )


def speed_outliers(
    readings: DataFrame, factor: float = 10.0, min_readings: int = 20
) -> DataFrame:
    """Find speeds more than `factor` median absolute deviations (MAD) from their segment's median.

    The MAD is floored at 1 km/h; otherwise any change on a constant-speed segment would be flagged.
    Medians, deviations and outlier values are all derived from a single speed histogram.
    """
    speeds = having(filter_with_vehicles(readings), "report_id").filter(
        is_finite("avg_speed")
    )
    histogram = Histogram.of(speeds, "report_id", "avg_speed")
    medians = materialize(
        histogram.percentiles(speed_median=50).filter(col("n") >= min_readings)
    )
    joined = lookup_join(histogram.rows, medians, "report_id")
    abs_dev = Histogram.of(
        joined, "report_id", expr("abs(value - speed_median)"), times="weight"
    )
    baselines = abs_dev.percentiles(speed_mad=50).join(medians, "report_id").drop("n")
    output_columns = ("reading_id", "report_id", "measured_at", "avg_speed")
    deviation = F.abs(col("avg_speed") - col("speed_median"))
    return (
        lookup_join(speeds.select(*output_columns), materialize(baselines), "report_id")
        .filter(deviation > factor * greatest("speed_mad", lit(1.0)))
        .select(*output_columns, "speed_median", "speed_mad")
    )


def device_speed_bias(readings: DataFrame, min_slots: int = 12) -> DataFrame:
    """Estimate each device's speed bias against the others on its segment, over shared slots.

    A `speed_bias` of several times its `standard_error` suggests the device needs calibration.
    The leave-one-out mean is derived from the slot total, which avoids a pairwise device join.
    """
    speeds = having(filter_valid_speed(readings), "report_id", "device_id").select(
        "report_id", "device_id", "measured_at", "avg_speed"
    )
    is_multi_device = (F.min("device_id") < F.max("device_id")).alias("several")
    shared_segments = materialize(
        speeds.groupBy("report_id").agg(is_multi_device).filter("several")
    )
    device_speeds = materialize(
        lookup_join(speeds, shared_segments, "report_id", "left_semi")
        .groupBy(
            "report_id", interval_start("measured_at", SLOT).alias("slot"), "device_id"
        )
        .agg(avg("avg_speed").alias("speed"))
    )
    slot_totals = device_speeds.groupBy("report_id", "slot").agg(
        F.sum("speed").alias("total"), (count("*") - 1).alias("n_others")
    )
    speed_diff = col("speed") - (col("total") - col("speed")) / col("n_others")
    return (
        device_speeds.join(
            slot_totals.filter(col("n_others") > 0), ["report_id", "slot"]
        )
        .groupBy("report_id", "device_id")
        .agg(
            count("*").alias("n_slots"),
            avg(speed_diff).alias("speed_bias"),
            (stddev_samp(speed_diff) / sqrt(count("*"))).alias("standard_error"),
        )
        .filter(col("n_slots") >= min_slots)
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, adding `n_copies` per row and `n_versions` per `reading_id`.

    All conflicting versions are kept, since there is no way to tell which is correct. Both counts
    share one shuffle by id. Skewed ids that are too large for one task are grouped by all columns
    instead, which spreads their versions across partitions and combines duplicates map-side.
    """
    n_copies = count("*").alias("n_copies")
    has_id = col("reading_id").isNotNull()
    hot_keys = _sample_skewed_id_hashes(readings)
    is_skewed = xxhash64("reading_id").isin(hot_keys)
    unskewed = (
        readings.filter(~is_skewed)
        .repartition("reading_id")
        .groupBy(*READINGS_SCHEMA)
        .agg(n_copies)
        .withColumn(
            "n_versions", when(has_id, expr("count(*) OVER (PARTITION BY reading_id)"))
        )
    )
    if not hot_keys:
        return unskewed
    skewed = materialize(
        readings.filter(is_skewed).groupBy(*READINGS_SCHEMA).agg(n_copies)
    )
    per_id = (
        skewed.filter(has_id).groupBy("reading_id").agg(count("*").alias("n_versions"))
    )
    return unskewed.unionByName(skewed.join(broadcast(per_id), "reading_id", "left"))


def _sample_skewed_id_hashes(readings: DataFrame) -> list[int]:
    """Return hashes of skewed ids, including null. They are sampled and only affect row routing."""
    sample = readings.select(xxhash64("reading_id").alias("id")).sample(
        SAMPLE_FRACTION, seed=0
    )
    counts = (
        sample.groupBy("id")
        .count()
        .filter(col("count") > ROWS_PER_ID * SAMPLE_FRACTION)
    )
    return [row.id for row in counts.orderBy(desc("count")).take(_MAX_SKEWED_IDS)]
