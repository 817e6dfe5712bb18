"""Schemas of the traffic tables.

Timestamps are `timestamp_ntz` values in UTC, so no result depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

TIME = "timestamp_ntz"

READINGS_SCHEMA = {
    "reading_id": "bigint",
    "report_id": "string",
    "measured_at": TIME,
    "avg_measured_time": "double",
    "avg_speed": "double",
    "vehicle_count": "bigint",
    "median_measured_time": "double",
    "device_id": "bigint",
    "status": "string",
}

SEGMENT_ATTRIBUTES = {
    "street1": "string",
    "lat1": "double",
    "lng1": "double",
    "city1": "string",
    "street2": "string",
    "lat2": "double",
    "lng2": "double",
    "city2": "string",
}

COORDINATES = ("lat1", "lng1", "lat2", "lng2")

SEGMENTS_SCHEMA = {"report_id": "string", **SEGMENT_ATTRIBUTES}

SEGMENT_EDITS_SCHEMA = {
    "edit_id": "bigint",
    "edited_at": TIME,
    "removed": "boolean",
    **SEGMENTS_SCHEMA,
}

SEGMENT_LINES_SCHEMA = {"line_no": "bigint", "line": "string"}

READING_LINES_SCHEMA = {"file_name": "string", **SEGMENT_LINES_SCHEMA}

MESSAGES_SCHEMA = {
    "msg_offset": "bigint",
    "topic_partition": "bigint",
    "arrived_at": TIME,
    "msg_key": "string",
    "payload": "string",
}

MAP_ZONES_SCHEMA = {
    "zone_id": "bigint",
    "zone_name": "string",
    "lat_min": "double",
    "lat_max": "double",
    "lng_min": "double",
    "lng_max": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
