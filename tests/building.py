"""Factories for small test tables. Fields that a test doesn't override get typical defaults."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lanewise import schemas
from lanewise.scratch import scratch_folder
from lanewise.sources.formats import READING_FIELDS
from lanewise.sources.tables import read_table

Rows = Iterable[Mapping | tuple]

MONDAY = datetime(2025, 5, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    schemas.TIME: pa.timestamp("us"),
}


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return MONDAY + timedelta(minutes=minutes, **timedelta_kwargs)


def make_reading(report_id: str | None = "A00001", **overrides) -> dict:
    defaults = {
        "reading_id": 1,
        "report_id": report_id,
        "measured_at": MONDAY,
        "avg_measured_time": 60.0,
        "avg_speed": 50.0,
        "vehicle_count": 3,
        "median_measured_time": 60.0,
        "device_id": 7,
        "status": "OK",
    }
    return defaults | overrides


def segment(
    report_id: str = "A00001",
    street: str | None = "Elm Road",
    city: str | None = "Ashby",
    start: tuple = (56.1, 10.1),
    end: tuple = (56.2, 10.2),
    **overrides,
) -> dict:
    row = (report_id, street, *start, city, street, *end, city)
    return dict(zip(schemas.SEGMENTS_SCHEMA, row)) | overrides


def make_reading_line(report_id: str | None = "A00001", **overrides) -> str:
    row = make_reading(report_id, **overrides)
    return ",".join(_format_field(row[name]) for name in READING_FIELDS)


def make_segment_line(*args, **kwargs) -> str:
    return ",".join(map(_format_field, segment(*args, **kwargs).values()))


def make_message(line: str, arrived_at: datetime = MONDAY, **overrides) -> dict:
    payload = json.dumps(line + "\n")
    return {
        "topic_partition": 0,
        "arrived_at": arrived_at,
        "payload": payload,
    } | overrides


def write_table(path: str | Path, schema: schemas.Schema, rows: Rows) -> None:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def make_df(spark: SparkSession, schema: schemas.Schema, rows: Rows) -> DataFrame:
    path = f"{scratch_folder(spark).removeprefix('file:')}/rows.parquet"
    write_table(path, schema, rows)
    return read_table(spark, path, schema)


def make_reading_lines_df(
    spark: SparkSession, lines_by_file: Mapping[str, Iterable[str]]
) -> DataFrame:
    rows = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    return make_df(spark, schemas.READING_LINES_SCHEMA, rows)


def make_segment_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return make_df(spark, schemas.SEGMENT_LINES_SCHEMA, enumerate(lines, 1))


def publish(topic_dir: Path, messages: Iterable[dict]) -> None:
    """Append one file to a file-based topic, assigning offsets to messages that lack one."""
    topic_dir.mkdir(exist_ok=True)
    file_index = len(list(topic_dir.iterdir()))
    rows = [
        {"msg_offset": file_index * 10**6 + i} | row for i, row in enumerate(messages)
    ]
    # Write, then rename atomically, so that a running stream never reads a partial file.
    write_table(topic_dir / "_unfinished", schemas.MESSAGES_SCHEMA, rows)
    (topic_dir / "_unfinished").rename(topic_dir / f"part-{file_index}.parquet")


def _format_field(value) -> str:
    if isinstance(value, datetime):
        return value.isoformat(timespec="seconds")
    return "" if value is None else str(value)
