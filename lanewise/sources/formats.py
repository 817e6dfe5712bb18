"""Positional formats and parsing for reading and segment lines.

Validation rules differ by job: the batch report accepts any numeric vehicle count, streaming jobs
require an integer, and training requires finite features. Each rule set is a `LineFormat`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, size, struct, substring, when

from lanewise.functions.fields import (
    as_finite_number,
    as_integer,
    as_number,
    as_text,
    as_time,
    split_fields,
)
from lanewise.functions.payloads import decode_payload
from lanewise.schemas import COORDINATES, SEGMENTS_SCHEMA

Parser = Callable[[Column], Column]

# The fields of a reading line, in positional order.
READING_FIELDS = (
    "status",
    "avg_measured_time",
    "avg_speed",
    "device_id",
    "median_measured_time",
    "measured_at",
    "vehicle_count",
    "reading_id",
    "report_id",
)
SEGMENT_FIELDS = tuple(SEGMENTS_SCHEMA)
# Legacy consumers truncate keys to this many characters.
LEGACY_KEY_LENGTH = 6

UNDECODABLE = "undecodable"
SHORT = "short"
FIELD_REASONS = {
    "avg_measured_time": "bad_travel_time",
    "avg_speed": "bad_speed",
    "vehicle_count": "bad_count",
    "measured_at": "bad_time",
    "reading_id": "bad_reading_id",
    **dict.fromkeys(COORDINATES, "bad_coordinate"),
}


@dataclass(frozen=True)
class LineFormat:
    """The fields a line must contain, with parsers for those to extract.

    If a required field fails to parse, the line is rejected; an optional field becomes null.
    """

    fields: tuple[str, ...]
    required: Mapping[str, Parser] = field(default_factory=dict)
    optional: Mapping[str, Parser] = field(default_factory=dict)

    def requiring(self, **parsers: Parser) -> LineFormat:
        return replace(self, required={**self.required, **parsers})

    def allowing(self, **parsers: Parser) -> LineFormat:
        return replace(self, optional={**self.optional, **parsers})


_FINITE_FEATURES = {
    "avg_measured_time": as_finite_number,
    "avg_speed": as_finite_number,
}

READING_KEY_FORMAT = LineFormat(READING_FIELDS).allowing(report_id=as_text)
READING_IDENTITY_FORMAT = READING_KEY_FORMAT.requiring(reading_id=as_integer)
MEASURED_READING_FORMAT = READING_KEY_FORMAT.requiring(
    avg_measured_time=as_number, avg_speed=as_number, vehicle_count=as_number
)
COUNTED_READING_FORMAT = MEASURED_READING_FORMAT.requiring(vehicle_count=as_integer)
TIMED_READING_FORMAT = COUNTED_READING_FORMAT.requiring(
    **_FINITE_FEATURES, measured_at=as_time
)
FULL_READING_FORMAT = COUNTED_READING_FORMAT.allowing(
    status=as_text,
    device_id=as_integer,
    median_measured_time=as_number,
    measured_at=as_time,
    reading_id=as_integer,
)
IDENTIFIED_READING_FORMAT = FULL_READING_FORMAT.requiring(reading_id=as_integer)
TRAINING_READING_FORMAT = LineFormat(READING_FIELDS, required=_FINITE_FEATURES)
SCORED_READING_FORMAT = replace(TRAINING_READING_FORMAT, fields=READING_FIELDS[:3])

SEGMENT_FORMAT = LineFormat(SEGMENT_FIELDS).allowing(
    **{name: as_number if name in COORDINATES else as_text for name in SEGMENT_FIELDS}
)
NUMERIC_SEGMENT_FORMAT = SEGMENT_FORMAT.requiring(
    **dict.fromkeys(COORDINATES, as_number)
)
LOCATED_SEGMENT_FORMAT = SEGMENT_FORMAT.requiring(
    **dict.fromkeys(COORDINATES, as_finite_number)
)


def parse_lines(
    lines: DataFrame, line_format: LineFormat, line: Column | None = None
) -> DataFrame:
    """Add the format's fields as typed columns, plus a rejection `reason` (null for valid lines).

    Parses the `line` column unless another expression is given. `reason` is the first failed
    check: null text, too few fields, then each required field in order.
    """
    fields = col("_fields")
    n_fields = len(line_format.fields)
    parsed_columns = {
        name: parser(get(fields, line_format.fields.index(name)))
        for name, parser in {**line_format.optional, **line_format.required}.items()
    }
    reason = when(fields.isNull(), UNDECODABLE).when(size(fields) < n_fields, SHORT)
    for name in line_format.required:
        reason = reason.when(col(name).isNull(), FIELD_REASONS[name])

    text = col("line") if line is None else line
    tokenized = _add_columns_without_inlining(
        lines, {"_fields": split_fields(text, n_fields)}
    )
    return (
        _add_columns_without_inlining(tokenized, parsed_columns)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def parse_messages(messages: DataFrame, line_format: LineFormat) -> DataFrame:
    """Decode batch or streaming message payloads and parse them with `parse_lines`."""
    return parse_lines(messages, line_format, decode_payload(col("payload")))


def parse_legacy_messages(messages: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse messages as legacy consumers do: skip decoding and truncate the key to a fixed length.

    Truncation strips the payload's trailing `\\n"` from a key of the standard length.
    """
    parsed = parse_lines(messages, line_format, col("payload"))
    return parsed.withColumn("report_id", substring("report_id", 1, LEGACY_KEY_LENGTH))


def filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull()).drop("reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull())


def null_unless_rejected(*names: str) -> list[Column]:
    """Null out the columns on valid rows, so that only quarantined rows incur their overhead."""
    return [when(col("reason").isNotNull(), col(name)).alias(name) for name in names]


def null_unless_valid(name: str) -> Column:
    """Null out the column on rejected rows, so that they never match when it is a join key."""
    return when(col("reason").isNull(), col(name)).alias(name)


def parse_segments(segment_lines: DataFrame) -> DataFrame:
    """Parse metadata lines into segment rows. Non-numeric coordinates become null."""
    return filter_valid(parse_lines(segment_lines, SEGMENT_FORMAT)).select(
        *SEGMENTS_SCHEMA
    )


def _add_columns_without_inlining(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Catalyst inlines a projected expression into every filter that uses it, which would decode and
    split a line a dozen times. A generator, even a single-row one, acts as an optimization barrier.
    """
    struct_column = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_column)))
