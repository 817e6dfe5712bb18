"""Mean, minimum and maximum of travel time, speed and vehicle count, by place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from lanewise.functions.geo import BoundingBox
from lanewise.functions.names import mask_non_ascii
from lanewise.operators.ordering import add_row_numbers
from lanewise.operators.places import (
    city_name,
    segment_places,
    segment_streets,
    segments_by,
    street_name,
)
from lanewise.operators.summaries import (
    MEASURES,
    REPORT_CONVENTION,
    UNCAPPED_CONVENTION,
    ReportingConvention,
    finalize_statistics,
    summarize_readings,
    merge_summaries,
    with_empty_summary,
)
from lanewise.operators.zones import join_zones
from lanewise.schemas import COORDINATES


def segment_summaries(readings: DataFrame, finite_only: bool = False) -> DataFrame:
    """Aggregate readings by `report_id`. This is the reports' only scan of the readings."""
    return readings.groupBy("report_id").agg(*summarize_readings(finite_only))


def place_summaries(
    summaries: DataFrame, segments: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Roll up `segment_summaries` output by `scope` and `name`, adding any `extra_aggs`."""
    return (
        summaries.join(segment_places(segments), "report_id")
        .groupBy("scope", "name")
        .agg(*merge_summaries("copies"), *extra_aggs)
    )


def traffic_report(
    summaries: DataFrame,
    segments: DataFrame,
    box: BoundingBox = BoundingBox(),
    convention: ReportingConvention = REPORT_CONVENTION,
) -> DataFrame:
    """Roll up `segment_summaries` output for the bounding box, each street and each city.

    Streets and cities are not filtered by the box. The box always gets a row, even if it is empty.
    """
    places = segment_places(segments, box=when(box.holds_segment(), ""))
    return (
        with_empty_summary(summaries.join(places, "report_id"), scope="box", name="")
        .groupBy("scope", "name")
        .agg(*merge_summaries("copies"))
        .select("scope", "name", "n", *finalize_statistics(convention))
    )


def street_statistics(
    readings: DataFrame,
    segments: DataFrame,
    convention: ReportingConvention = REPORT_CONVENTION,
) -> DataFrame:
    """Compute statistics per street name across cities, ranked by maximum vehicle count."""
    return _ranked_statistics(readings, segments, "street", street_name(), convention)


def city_statistics(
    readings: DataFrame,
    segments: DataFrame,
    convention: ReportingConvention = REPORT_CONVENTION,
) -> DataFrame:
    """Compute statistics per city, ranked by maximum vehicle count."""
    return _ranked_statistics(readings, segments, "city", city_name(), convention)


def _ranked_statistics(
    readings: DataFrame,
    segments: DataFrame,
    key: str,
    key_expr: Column,
    convention: ReportingConvention,
) -> DataFrame:
    stats = (
        segment_summaries(readings)
        .join(segments_by(segments, **{key: key_expr}), "report_id")
        .groupBy(key)
        .agg(*merge_summaries("copies"))
        .select(key, "n", *finalize_statistics(convention))
    )
    return add_row_numbers(stats, [], [desc("count_max"), key], "rank")


def ascii_place_statistics(
    readings: DataFrame,
    segments: DataFrame,
    convention: ReportingConvention = REPORT_CONVENTION,
) -> DataFrame:
    """Group street and city statistics by ASCII-only name; `n_spellings` counts merged names."""
    return (
        place_summaries(segment_summaries(readings), segments)
        .groupBy("scope", mask_non_ascii("name").alias("name"))
        .agg(count("*").alias("n_spellings"), *merge_summaries())
        .select("scope", "name", "n_spellings", "n", *finalize_statistics(convention))
    )


def clamped_extremes(
    readings: DataFrame,
    segments: DataFrame,
    convention: ReportingConvention = REPORT_CONVENTION,
) -> DataFrame:
    """Find street and city minima and maxima that were clamped to the cap or the floor.

    Each row has the `reported` value and the `measured` one, which is null if there was none.
    """
    extremes = [
        struct(
            lit(measure).alias("measure"),
            lit(stat).alias("stat"),
            col(f"{measure}_{stat}").alias("reported"),
            col(f"{measure}_{suffix}").alias("measured"),
        )
        for measure in MEASURES
        for stat, suffix in (("min", "low"), ("max", "high"))
    ]
    return (
        place_summaries(segment_summaries(readings), segments)
        .select("*", *finalize_statistics(convention))
        .select("scope", "name", inline(array(*extremes)))
        .filter(~col("reported").eqNullSafe(col("measured")))
    )


def zone_statistics(
    readings: DataFrame,
    segments: DataFrame,
    zones: DataFrame,
    convention: ReportingConvention = REPORT_CONVENTION,
) -> DataFrame:
    """Compute bounding-box statistics for every zone in `zones`, including empty ones."""
    coordinates = segments_by(segments, **{name: col(name) for name in COORDINATES})
    summaries = segment_summaries(readings).join(coordinates, "report_id")
    per_zone = (
        join_zones(summaries, zones).groupBy("zone_id").agg(*merge_summaries("copies"))
    )
    return zones.join(per_zone, "zone_id", "left").select(
        "zone_id",
        "zone_name",
        coalesce("n", lit(0)).alias("n"),
        *finalize_statistics(convention),
    )


def city_street_rollup(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Roll up finite values to street, city and grand total levels, with unclamped min/max."""
    street_level = struct(lit("street").alias("level"), "city", "street")
    city_level = street_level.withField("level", lit("city")).withField(
        "street", lit(None)
    )
    total_level = city_level.withField("level", lit("all")).withField("city", lit(None))
    levels = segment_streets(segments).select(
        "report_id", "copies", inline(array(street_level, city_level, total_level))
    )
    members = levels.groupBy("report_id", "level", "city", "street").agg(
        F.sum("copies").alias("copies")
    )
    summaries = segment_summaries(readings, finite_only=True).join(members, "report_id")
    return (
        with_empty_summary(summaries, level="all")
        .groupBy("level", "city", "street")
        .agg(count("report_id").alias("n_segments"), *merge_summaries("copies"))
        .select(
            "level",
            "city",
            "street",
            "n",
            "n_segments",
            *finalize_statistics(UNCAPPED_CONVENTION),
        )
    )
