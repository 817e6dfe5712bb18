"""Traffic by place and time: peaks, flows, heat maps, weekly patterns and delay.

Every analysis pre-aggregates the readings to one row per segment and period before joining the
segment register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    greatest,
    hour,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    weekday,
    when,
)

from lanewise.functions.clock import HOUR, day_of, interval_start, week_of
from lanewise.functions.geo import has_valid_coordinates
from lanewise.functions.numeric import finite_or_null, weighted_co_moment
from lanewise.operators.percentiles import Histogram
from lanewise.operators.places import (
    segment_cities,
    segment_streets,
    segments_by,
    total_over_copies,
)
from lanewise.operators.readings import (
    having,
    aggregate_by_segment_and_day,
    filter_valid_speed,
    filter_valid_travel_time,
    filter_with_vehicles,
)
from lanewise.operators.skew import lookup_join
from lanewise.scratch import materialize


def busiest_streets_per_city(
    readings: DataFrame, segments: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` streets per city and week by peak vehicle count, with first peak time."""
    sort_key = struct(
        (-col("vehicle_count")).alias("less"), col("measured_at").alias("at")
    )
    street_peaks = (
        having(filter_with_vehicles(readings), "measured_at")
        .groupBy("report_id", week_of("measured_at").alias("week"))
        .agg(F.min(sort_key).alias("peak"))
        .join(segment_streets(segments), "report_id")
        .groupBy("city", "week", "street")
        .agg(F.min("peak").alias("peak"))
    )
    # Spark also applies the rank limit map-side, so even a huge city shuffles only its top rows.
    rank_window = Window.partitionBy("city", "week").orderBy("peak.less", "street")
    return street_peaks.select(
        "city",
        "week",
        row_number().over(rank_window).alias("rank"),
        "street",
        (-col("peak.less")).alias("count_max"),
        col("peak.at").alias("peak_at"),
    ).filter(col("rank") <= top_n)


def intercity_flows(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute gross and net daily vehicle flows on segments that connect two cities."""
    crossings = segments_by(
        segments.filter(col("city1") != col("city2")),
        from_city=col("city1"),
        to_city=col("city2"),
    )
    travel_time = finite_or_null("avg_measured_time")
    mean_time = try_divide(total_over_copies("seconds"), total_over_copies("timed"))
    flows = (
        aggregate_by_segment_and_day(
            filter_with_vehicles(readings),
            F.sum("vehicle_count").alias("vehicles"),
            F.sum(travel_time).alias("seconds"),
            count(travel_time).alias("timed"),
        )
        .join(crossings, "report_id")
        .groupBy("from_city", "to_city", "day")
        .agg(
            count("*").alias("n_segments"),
            total_over_copies("vehicles").alias("vehicles"),
            mean_time.alias("time_avg"),
        )
    )
    city_pair_window = Window.partitionBy(
        least("from_city", "to_city"), greatest("from_city", "to_city"), "day"
    )
    reverse_flow = F.sum("vehicles").over(city_pair_window) - col("vehicles")
    return flows.withColumn("net_vehicles", col("vehicles") - reverse_flow)


def grid_heat_map(
    readings: DataFrame, segments: DataFrame, per_degree: int = 64
) -> DataFrame:
    """Compute volume and mean speed per grid cell and hour of day, binned by segment midpoint."""
    cells = segments_by(
        segments.filter(has_valid_coordinates()),
        cell_row=floor((col("lat1") + col("lat2")) * (per_degree / 2)).try_cast("int"),
        cell_col=floor((col("lng1") + col("lng2")) * (per_degree / 2)).try_cast("int"),
    )
    vehicles = total_over_copies("vehicles")
    return (
        having(filter_valid_speed(readings), "measured_at")
        .groupBy("report_id", hour("measured_at").alias("hour"))
        .agg(
            F.sum("vehicle_count").alias("vehicles"),
            F.sum(col("avg_speed") * col("vehicle_count")).alias("speed_mass"),
        )
        .join(cells, "report_id")
        .groupBy("cell_row", "cell_col", "hour")
        .agg(
            count("*").alias("n_segments"),
            vehicles.alias("vehicles"),
            (total_over_copies("speed_mass") / vehicles).alias("speed_weighted"),
        )
    )


def weekly_city_profile(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute mean vehicle count, mean speed and speed stddev per city, weekday and hour."""
    hourly = (
        filter_valid_speed(readings)
        .groupBy("report_id", interval_start("measured_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n"),
            F.sum(col("vehicle_count").cast("double")).alias("vehicles"),
            F.sum("avg_speed").alias("speed_sum"),
            (count("*") * var_pop("avg_speed")).alias("speed_spread"),
            F.min("avg_speed").alias("speed_low"),
            F.max("avg_speed").alias("speed_high"),
        )
    )
    n = total_over_copies("n")
    mean = col("speed_sum") / col("n")
    ss_between = greatest(
        weighted_co_moment(mean, mean, col("n") * col("copies")), lit(0.0)
    )
    ss_total = when(F.min("speed_low") == F.max("speed_high"), 0.0).otherwise(
        total_over_copies("speed_spread") + ss_between
    )
    return (
        hourly.join(segment_cities(segments), "report_id")
        .groupBy(
            "city",
            (weekday(day_of("hour_start")) + 1).alias("weekday"),
            hour("hour_start").alias("hour"),
        )
        .agg(
            n.alias("n"),
            count_distinct("hour_start").alias("n_days"),
            (total_over_copies("vehicles") / n).alias("count_avg"),
            (total_over_copies("speed_sum") / n).alias("speed_avg"),
            sqrt(try_divide(ss_total, n - 1)).alias("speed_stddev"),
        )
    )


def week_over_week_change(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each street's daily volume and mean speed, with ratios to seven days earlier."""
    daily = (
        aggregate_by_segment_and_day(
            filter_valid_speed(readings),
            count("*").alias("n"),
            F.sum("vehicle_count").alias("vehicles"),
            F.sum("avg_speed").alias("speed_sum"),
        )
        .join(segment_streets(segments), "report_id")
        .groupBy("city", "street", "day")
        .agg(
            total_over_copies("vehicles").alias("vehicles"),
            (total_over_copies("speed_sum") / total_over_copies("n")).alias(
                "speed_avg"
            ),
        )
    )
    prev_week_window = (
        Window.partitionBy("city", "street")
        .orderBy(unix_date("day"))
        .rangeBetween(-7, -7)
    )
    return daily.withColumns(
        {
            "vehicles_ratio": col("vehicles")
            / F.max("vehicles").over(prev_week_window),
            "speed_ratio": col("speed_avg") / F.max("speed_avg").over(prev_week_window),
        }
    )


def city_delay_hours(
    readings: DataFrame, segments: DataFrame, free_flow_pct: int = 15
) -> DataFrame:
    """Compute vehicle-hours of travel and of delay relative to free flow, per city and day.

    A segment's free-flow travel time is the `free_flow_pct` percentile of all its travel times.
    """
    trips = materialize(
        aggregate_by_segment_and_day(
            having(filter_valid_travel_time(readings), "report_id"),
            count("*").alias("n"),
            F.sum("vehicle_count").alias("vehicles"),
            by=["avg_measured_time"],
        ).withColumnRenamed("avg_measured_time", "seconds")
    )
    histogram = Histogram.of(trips, "report_id", "seconds", times="n")
    free_flow_times = histogram.percentiles(free_time=free_flow_pct).drop("n")
    segment_lookup = materialize(
        free_flow_times.join(segment_cities(segments), "report_id")
    )
    city_trips = lookup_join(trips, segment_lookup, "report_id")
    vehicles = col("vehicles") * col("copies")
    delay = greatest(col("seconds") - col("free_time"), lit(0.0))
    return city_trips.groupBy("city", "day").agg(
        F.sum(vehicles).alias("vehicles"),
        (F.sum(vehicles * col("seconds")) / HOUR).alias("travel_hours"),
        (F.sum(vehicles * delay) / HOUR).alias("delay_hours"),
    )
