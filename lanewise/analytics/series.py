"""Per-segment time series analytics: daily summaries, peaks, reliability and congestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from lanewise.functions.clock import DAY, SLOT, slot_number, slot_start
from lanewise.functions.numeric import is_finite
from lanewise.operators.percentiles import Histogram
from lanewise.operators.readings import (
    having,
    aggregate_by_segment_and_day,
    filter_valid_speed,
    filter_valid_travel_time,
    filter_with_vehicles,
)
from lanewise.operators.slots import (
    SLOTS_PER_HOUR,
    segment_slot_window,
    slot_series,
    slot_speeds,
)
from lanewise.operators.summaries import (
    STATISTICS_SCHEMA,
    UNCAPPED_CONVENTION,
    finalize_statistics,
    summarize_readings,
)

SLOTS_PER_DAY = DAY // SLOT

DAILY_SUMMARY = {
    "report_id": "string",
    "day": "date",
    "n": "bigint",
    "n_slots": "bigint",
    "vehicles": "bigint",
    "speed_weighted": "double",
    **STATISTICS_SCHEMA,
}


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute daily coverage, volume, vehicle-weighted speed and unclamped min/max per segment."""
    vehicles = when(col("vehicle_count") > 0, col("vehicle_count"))
    weight = when(is_finite("avg_speed"), vehicles)
    slot = pmod(slot_number("measured_at"), lit(SLOTS_PER_DAY))
    summaries = aggregate_by_segment_and_day(
        having(readings, "report_id").withColumn("slot_of_day", slot.cast("int")),
        *summarize_readings(finite_only=True),
        _count_distinct_below("slot_of_day", SLOTS_PER_DAY).alias("n_slots"),
        coalesce(F.sum(vehicles), lit(0)).alias("vehicles"),
        (F.sum(col("avg_speed") * weight) / F.sum(weight)).alias("speed_weighted"),
    )
    return summaries.select("*", *finalize_statistics(UNCAPPED_CONVENTION)).select(
        *DAILY_SUMMARY
    )


def _count_distinct_below(column: str, bound: int) -> Column:
    """Count distinct integers in [0, `bound`), using bitmasks to avoid an extra shuffle."""
    masks = (
        expr(f"bit_or(IF({column} div 64 = {word}, shiftleft(1L, {column} % 64), 0L))")
        for word in range(-(-bound // 64))
    )
    return sum(bit_count(mask) for mask in masks).cast("bigint")


def segment_peak_hour(readings: DataFrame) -> DataFrame:
    """Find each segment's busiest 60-minute window starting on each day; it may cross midnight."""
    next_hour_window = segment_slot_window().rangeBetween(0, SLOTS_PER_HOUR - 1)
    sort_key = struct((-col("volume")).alias("less"), "slot")
    day = date_from_unix_date(floor(col("slot") / SLOTS_PER_DAY).cast("int"))
    return (
        slot_series(filter_with_vehicles(readings), "vehicles")
        .withColumn("volume", F.sum("vehicles").over(next_hour_window))
        .groupBy("report_id", day.alias("day"))
        .agg(
            slot_start(F.min(sort_key).slot).alias("peak_start"),
            F.max("volume").alias("peak_vehicles"),
            F.sum("vehicles").alias("day_vehicles"),
        )
    )


def travel_time_reliability(readings: DataFrame) -> DataFrame:
    """Compute exact travel-time percentiles and the p95/p50 ratio for each segment."""
    valid_readings = having(filter_valid_travel_time(readings), "report_id")
    histogram = Histogram.of(valid_readings, "report_id", "avg_measured_time")
    return histogram.percentiles(time_p15=15, time_p50=50, time_p95=95).withColumn(
        "buffer_ratio", col("time_p95") / col("time_p50")
    )


def congestion_episodes(
    readings: DataFrame,
    free_flow_pct: int = 85,
    speed_ratio: float = 0.5,
    min_slots: int = 3,
) -> DataFrame:
    """Find runs of consecutive slots with a speed below `speed_ratio` times the free-flow speed.

    The free-flow speed is the `free_flow_pct` percentile of the segment's speeds.
    """
    valid_readings = having(filter_valid_speed(readings), "report_id", "measured_at")
    histogram = Histogram.of(valid_readings, "report_id", "avg_speed")
    return (
        slot_speeds(readings, "vehicles")
        .join(histogram.percentiles(free_speed=free_flow_pct).drop("n"), "report_id")
        .filter(col("speed") < col("free_speed") * speed_ratio)
        .withColumn("run", col("slot") - row_number().over(segment_slot_window()))
        .groupBy("report_id", "run")
        .agg(
            count("*").alias("n_slots"),
            slot_start(F.min("slot")).alias("started_at"),
            slot_start(F.max("slot") + 1).alias("ended_at"),
            F.min("speed").alias("speed_min"),
            F.sum("vehicles").alias("vehicles"),
            F.max("free_speed").alias("free_speed"),
        )
        .filter(col("n_slots") >= min_slots)
        .drop("run", "n_slots")
    )


def regular_speed_series(readings: DataFrame, max_gap_slots: int = 5) -> DataFrame:
    """Resample speeds to 5-minute slots, interpolate short gaps and add a trailing hourly mean."""
    step, offset = col("step"), col("ahead")
    gap_slots = when(step <= max_gap_slots + 1, step - 1).otherwise(0)
    interpolated = col("speed") + (col("next_speed") - col("speed")) * offset / step
    trailing_hour_window = segment_slot_window().rangeBetween(1 - SLOTS_PER_HOUR, 0)
    return (
        slot_speeds(readings, "n")
        .withColumns(
            {
                "step": lead("slot").over(segment_slot_window()) - col("slot"),
                "next_speed": lead("speed").over(segment_slot_window()),
            }
        )
        .withColumn("ahead", explode(sequence(lit(0), gap_slots)))
        .select(
            "report_id",
            (col("slot") + offset).alias("slot"),
            when(offset == 0, col("n")).otherwise(0).alias("n"),
            when(offset == 0, col("speed")).otherwise(interpolated).alias("speed"),
        )
        .select(
            "report_id",
            slot_start("slot").alias("slot_start"),
            "n",
            "speed",
            avg("speed").over(trailing_hour_window).alias("speed_hour"),
        )
    )
