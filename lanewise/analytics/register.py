"""Segment register analyses: version history, data quality checks and join key coverage."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from lanewise.functions.geo import has_valid_coordinates, haversine_metres
from lanewise.functions.names import fold_name
from lanewise.operators.readings import (
    implied_metres,
    filter_valid_speed,
    filter_valid_travel_time,
)
from lanewise.operators.timelines import collapse_state_runs
from lanewise.schemas import COORDINATES, SEGMENT_ATTRIBUTES, TIME
from lanewise.scratch import materialize

SEGMENT_VERSIONS = {
    "report_id": "string",
    "valid_from": TIME,
    "valid_to": TIME,
    **SEGMENT_ATTRIBUTES,
}


def edit_states(edits: DataFrame) -> DataFrame:
    """Return (`report_id`, `at`, `state`) rows with the attributes in effect from each edit.

    `state` is null after a removal. For edits with the same timestamp, the highest `edit_id` wins.
    """
    state = when(~col("removed"), struct(*SEGMENT_ATTRIBUTES))
    return edits.groupBy("report_id", col("edited_at").alias("at")).agg(
        max_by(state, "edit_id").alias("state")
    )


def segment_versions(edits: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from the edit log, each valid until the next change or removal.

    No-op edits do not create a new version.
    """
    versions = collapse_state_runs(edit_states(edits), "report_id").filter(
        col("state").isNotNull()
    )
    return versions.select("report_id", "first_at", "next_at", "state.*").toDF(
        *SEGMENT_VERSIONS
    )


def key_coverage(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Classify each join key as `no_segment`, `no_readings`, `multiplied` (fan-out) or `ok`."""
    keys = readings.select(
        "report_id", "reading_id", lit(True).alias("is_reading")
    ).unionByName(
        segments.select("report_id", lit(False).alias("is_reading")),
        allowMissingColumns=True,
    )
    n_readings = count_if("is_reading")
    n_segment_rows = count_if(~col("is_reading"))
    join_status = (
        when(n_segment_rows == 0, "no_segment")
        .when(n_readings == 0, "no_readings")
        .when(n_segment_rows > 1, "multiplied")
        .otherwise("ok")
    )
    return keys.groupBy("report_id").agg(
        n_readings.alias("n_readings"),
        count_distinct("reading_id").alias("n_distinct"),
        n_segment_rows.alias("n_segment_rows"),
        (n_readings * n_segment_rows).alias("n_pairs"),
        join_status.alias("verdict"),
    )


def segment_register_audit(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per register key and failed check, with the number of affected readings."""
    attributes = struct(*SEGMENT_ATTRIBUTES)
    name_cols = ("street1", "city1", "street2", "city2")
    has_missing_name = reduce(
        or_, (coalesce(name, lit("")) == "" for name in name_cols)
    )
    checks = {
        "repeated_key": count("*") > 1,
        "conflicting_key": F.min(attributes) != F.max(attributes),
        "empty_key": col("report_id") == "",
        "missing_name": bool_or(has_missing_name),
        "bad_coordinate": bool_or(~has_valid_coordinates()),
    }
    failed_checks = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    return (
        segments.groupBy("report_id")
        .agg(failed_checks.alias("problems"), count("*").alias("n_rows"))
        .filter(size("problems") > 0)
        .join(readings.groupBy("report_id").count(), "report_id", "left")
        .select(
            "report_id",
            explode("problems").alias("problem"),
            "n_rows",
            coalesce("count", lit(0)).alias("n_readings"),
        )
    )


def place_name_variants(segments: DataFrame) -> DataFrame:
    """Find street and city names that differ only in case, whitespace or Unicode form.

    `preferred` is the most frequent spelling in the register.
    """
    scoped_names = [
        struct(lit(scope).alias("scope"), col(f"{scope}{endpoint}").alias("name"))
        for scope in ("street", "city")
        for endpoint in (1, 2)
    ]
    name_counts = materialize(
        segments.select(inline(array(*scoped_names)))
        .groupBy("scope", "name")
        .agg(count("*").alias("n"))
        .withColumn("folded", fold_name("name"))
    ).filter(col("folded") != "")
    sort_key = struct(-col("n"), "name")
    variant_groups = (
        name_counts.groupBy("scope", "folded")
        .agg(count("*").alias("spellings"), min_by("name", sort_key).alias("preferred"))
        .filter(col("spellings") > 1)
    )
    return name_counts.join(variant_groups, ["scope", "folded"]).select(
        "scope", "name", "folded", "n", "preferred"
    )


def segment_length_check(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Compare the length implied by a segment's readings with the distance between its endpoints.

    A `ratio` far from 1 suggests wrong coordinates. It is null for endpoints under a metre apart.
    """
    implied_lengths = (
        filter_valid_speed(filter_valid_travel_time(readings))
        .groupBy("report_id")
        .agg(avg(implied_metres()).alias("implied_metres"))
    )
    endpoint_distance = col("straight_metres")
    return (
        segments.filter(has_valid_coordinates())
        .select("report_id", *COORDINATES)
        .distinct()
        .join(implied_lengths, "report_id")
        .withColumn("straight_metres", haversine_metres())
        .withColumn(
            "ratio",
            when(endpoint_distance >= 1, col("implied_metres") / endpoint_distance),
        )
    )
