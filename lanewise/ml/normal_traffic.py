"""Learn per-segment traffic baselines from the archive and classify slowdowns against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    hour,
    lag,
    lit,
    map_from_entries,
    minute,
    percentile_approx,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    try_element_at,
    weekday,
    when,
    xxhash64,
)

from lanewise.functions.clock import (
    MINUTE,
    SLOT,
    day_of,
    duration,
    interval_start,
    slot_number,
)
from lanewise.operators.network import segment_points
from lanewise.operators.readings import (
    having,
    implied_metres,
    filter_valid_speed,
    filter_valid_travel_time,
)
from lanewise.operators.slots import segment_slot_window
from lanewise.operators.summaries import MEASURES
from lanewise.schemas import TIME
from lanewise.scratch import materialize

# A slot is slow if its speed is below this fraction of the segment's baseline.
SLOW_SPEED_RATIO = 0.55
# Slow slots at most this far apart belong to one slowdown.
MAX_STEP_SLOTS = 2
# Minimum slow slots for an incident; one fewer is enough if an adjacent segment is also slow.
MIN_INCIDENT_SLOTS = 3
# Segments with fewer archived slots fall back to the street, city or network baseline.
MIN_HISTORY_SLOTS = 6
# Travel time and speed are inconsistent if their implied length is off by more than this factor.
LENGTH_TOLERANCE = 1.5

NORMAL_TRAFFIC_SCHEMA = {
    "report_id": "string",
    "usual_speed": "double",
    "usual_metres": "double",
    "band_speeds": "map<int, double>",
}

POOLED_TRAFFIC_SCHEMA = {
    "pool": "string",
    "usual_speed": "double",
    "band_factors": "map<int, double>",
}

# A segment's pools in fallback order, most specific first.
_POOL_COLUMNS = ("street_pool", "city_pool", "network_pool")
_NETWORK_POOL = "network"

SLOT_METRICS_SCHEMA = {
    "report_id": "string",
    "slot_start": TIME,
    "n": "bigint",
    "n_flagged": "bigint",
    "speed_sum": "double",
    "metres_sum": "double",
    "least_print": "bigint",
    "greatest_print": "bigint",
}

SLOWDOWNS_SCHEMA = {
    "report_id": "string",
    "started_at": TIME,
    "ended_at": TIME,
    "n_slots": "bigint",
    "speed_avg": "double",
    "expected_speed": "double",
    "neighbour_slow": "boolean",
    "verdict": "string",
}


def aggregate_slot_metrics(readings: DataFrame) -> DataFrame:
    """Aggregate readings into mergeable metrics per segment and slot.

    `least_print` and `greatest_print` are the min and max hash of each reading's three measures;
    they are equal when a sensor is stuck.
    """
    fingerprint = xxhash64(*MEASURES.values())
    return (
        having(filter_valid_speed(filter_valid_travel_time(readings)), "report_id")
        .groupBy("report_id", interval_start("measured_at", SLOT).alias("slot_start"))
        .agg(
            count("*").alias("n"),
            count_if(col("status").isin("DEGRADED", "CALIBRATING")).alias("n_flagged"),
            F.sum("avg_speed").alias("speed_sum"),
            F.sum(implied_metres()).alias("metres_sum"),
            F.min(fingerprint).alias("least_print"),
            F.max(fingerprint).alias("greatest_print"),
        )
    )


def aggregate_half_hours(readings: DataFrame) -> DataFrame:
    """Aggregate archived readings to one row per segment and half hour for baseline training."""
    slot_bitmask = expr(
        f"bit_or(shiftleft(1, int(minute(measured_at) div {SLOT // MINUTE})))"
    )
    return (
        having(filter_valid_speed(filter_valid_travel_time(readings)), "report_id")
        .groupBy(
            "report_id", interval_start("measured_at", 30 * MINUTE).alias("slot_start")
        )
        .agg(
            bit_count(slot_bitmask).alias("n_slots"),
            avg("avg_speed").alias("speed"),
            avg(implied_metres()).alias("metres"),
        )
        .withColumn("band", _half_hour_band())
    )


def learn_normal_traffic(history: DataFrame) -> DataFrame:
    """Compute each segment's usual speed and length, and its speed in each half-hour band.

    A band's speed is the upper median across days. Congestion that recurs on most days therefore
    counts as normal, while a one-off incident in the archive does not. Bands observed on only one
    day are excluded because the two cases can't be distinguished.
    """
    return (
        history.repartition("report_id")
        .groupBy("report_id", "band")
        .agg(
            count("*").alias("n_days"),
            F.sum("n_slots").alias("n_slots"),
            _upper_median("speed").alias("speed"),
            _upper_median("metres").alias("metres"),
        )
        .groupBy("report_id")
        .agg(
            F.sum("n_slots").alias("n_slots"),
            _upper_median("speed").alias("usual_speed"),
            _upper_median("metres").alias("usual_metres"),
            map_from_entries(
                collect_list(when(col("n_days") > 1, struct("band", "speed")))
            ).alias("band_speeds"),
        )
        .filter(col("n_slots") >= MIN_HISTORY_SLOTS)
        .select(*NORMAL_TRAFFIC_SCHEMA)
    )


def learn_pooled_traffic(
    history: DataFrame, baselines: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute street, city and network baselines to use where a segment lacks history.

    Each pool has a usual speed and, per band, a factor relative to the usual speed. Both use the
    lower quartile of the pool's segments to avoid false positives on its slower roads. Each factor
    is then the upper median across days, and requires at least two days.
    """
    members = _with_pools(baselines, segments).withColumn(
        "pool", explode(array(*_POOL_COLUMNS))
    )
    members = having(members, "pool").select("report_id", "usual_speed", "pool")
    factors = (
        history.join(members, "report_id")
        .groupBy("pool", "band", "slot_start")
        .agg(_lower_quartile(col("speed") / col("usual_speed")).alias("factor"))
        .groupBy("pool", "band")
        .agg(count("*").alias("n_days"), _upper_median("factor").alias("factor"))
        .filter("n_days > 1")
        .groupBy("pool")
        .agg(
            map_from_entries(collect_list(struct("band", "factor"))).alias(
                "band_factors"
            )
        )
    )
    speeds = members.groupBy("pool").agg(
        _lower_quartile("usual_speed").alias("usual_speed")
    )
    return speeds.join(factors, "pool", "left")


def classify_slowdowns(
    slot_metrics: DataFrame,
    baselines: DataFrame,
    pool_baselines: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """Group slow slots into runs and assign each run the first matching `verdict`.

    - `sensor_fault`: the values are stuck, or most slots are flagged or inconsistent.
    - `rush_hour`: most slots are not slow relative to the baseline for that time of day.
    - `too_short`: the run is too short to rule out a single slow vehicle.
    - `incident`: none of the above.
    """
    speed = col("speed_sum") / col("n")
    n = col("n")
    length_ratio = try_divide(col("metres_sum") / n, "usual_metres")
    is_consistent = length_ratio.between(1 / LENGTH_TOLERANCE, LENGTH_TOLERANCE)
    slow_slots = materialize(
        _with_baselines(slot_metrics, baselines, pool_baselines, segments)
        .filter(speed < SLOW_SPEED_RATIO * col("usual_speed"))
        .select(
            "report_id",
            "slot_start",
            slot_number("slot_start").alias("slot"),
            speed.alias("speed"),
            "expected",
            (~is_consistent | (2 * col("n_flagged") > n)).alias("doubtful"),
            "least_print",
            "greatest_print",
        )
    )

    n_slots = count("*")
    has_slow_neighbour = count("shared") > 0
    is_stuck = (n_slots > 1) & (F.min("least_print") == F.max("greatest_print"))
    verdict = (
        when(is_stuck | _is_majority(col("doubtful")), "sensor_fault")
        .when(
            _is_majority(col("speed") >= SLOW_SPEED_RATIO * col("expected")),
            "rush_hour",
        )
        .when(
            n_slots + has_slow_neighbour.cast("int") < MIN_INCIDENT_SLOTS, "too_short"
        )
        .otherwise("incident")
    )
    return (
        slow_slots.join(
            _slots_with_slow_neighbours(slow_slots, segments),
            ["report_id", "slot"],
            "left",
        )
        .withColumn(
            "opens",
            col("slot") - lag("slot").over(segment_slot_window()) > MAX_STEP_SLOTS,
        )
        .withColumn("run", count_if("opens").over(segment_slot_window()))
        .groupBy("report_id", "run")
        .agg(
            F.min("slot_start").alias("started_at"),
            (F.max("slot_start") + duration(SLOT)).alias("ended_at"),
            n_slots.alias("n_slots"),
            avg("speed").alias("speed_avg"),
            avg("expected").alias("expected_speed"),
            has_slow_neighbour.alias("neighbour_slow"),
            verdict.alias("verdict"),
        )
        .drop("run")
    )


def find_affected_slots(slot_metrics: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the (`report_id`, `slot_start`) keys whose verdict the given metrics can change."""
    slot_keys = slot_metrics.select("report_id", "slot_start")
    points = segment_points(segments)
    point_slots = (
        slot_keys.join(points, "report_id").select("point", "slot_start").distinct()
    )
    return (
        point_slots.join(points, "point")
        .select(*slot_keys.columns)
        .union(slot_keys)
        .distinct()
    )


def _with_pools(df: DataFrame, segments: DataFrame) -> DataFrame:
    location = F.max(struct("city1", "street1"))
    pools = (
        having(segments, "city1")
        .groupBy("report_id")
        .agg(
            when(location.street1.isNotNull(), to_json(location)).alias("street_pool"),
            to_json(array(location.city1)).alias("city_pool"),
        )
    )
    return df.join(pools, "report_id", "left").withColumn(
        "network_pool", lit(_NETWORK_POOL)
    )


def _with_baselines(
    slot_metrics: DataFrame,
    baselines: DataFrame,
    pool_baselines: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """Add `usual_speed`, `usual_metres` and the speed `expected` at that time of day."""
    df = _with_pools(slot_metrics, segments).join(baselines, "report_id", "left")
    pool_baselines = pool_baselines.select(
        "pool", struct("usual_speed", "band_factors").alias("learnt")
    )
    for pool in _POOL_COLUMNS[:-1]:
        df = df.join(pool_baselines.toDF(pool, f"of_{pool}"), pool, "left")
    network_baseline = (
        pool_baselines.filter(col("pool") == _NETWORK_POOL).select("learnt").scalar()
    )
    usual_speed = coalesce(
        "usual_speed", *(f"of_{pool}.usual_speed" for pool in _POOL_COLUMNS)
    )
    factors = (
        try_element_at(f"of_{pool}.band_factors", _half_hour_band())
        for pool in _POOL_COLUMNS
    )
    pooled_speed = usual_speed * coalesce(*factors, lit(1.0))
    expected_speed = coalesce(
        try_element_at("band_speeds", _half_hour_band()), pooled_speed
    )
    df = df.withColumn("of_network_pool", network_baseline)
    return df.withColumns({"usual_speed": usual_speed, "expected": expected_speed})


def _slots_with_slow_neighbours(
    slow_slots: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the slow slots in which another segment sharing an endpoint is also slow."""
    point_slots = slow_slots.select("report_id", "slot").join(
        segment_points(segments), "report_id"
    )
    shared_point_slots = (
        point_slots.groupBy("point", "slot").count().filter(col("count") > 1)
    )
    return (
        point_slots.join(shared_point_slots, ["point", "slot"], "left_semi")
        .select("report_id", "slot", lit(True).alias("shared"))
        .distinct()
    )


def _half_hour_band() -> Column:
    """Return the half-hour index of `slot_start`: 0 to 47 on weekdays, 48 to 95 on weekends."""
    is_weekend = (weekday(day_of("slot_start")) >= 5).cast("int")
    return (
        is_weekend * 48
        + hour("slot_start") * 2
        + (minute("slot_start") >= 30).cast("int")
    )


def _upper_median(column: str) -> Column:
    """Return an aggregate expression for the upper median.

    It collects all values, so use it only on small groups, e.g. days per band or bands per segment.
    """
    values = sort_array(collect_list(column))
    return get(values, floor(size(values) / 2).cast("int"))


def _lower_quartile(column: Column | str) -> Column:
    return percentile_approx(column, 0.25)


def _is_majority(condition: Column) -> Column:
    return 2 * count_if(condition) > count("*")
