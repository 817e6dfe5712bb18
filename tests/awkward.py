"""Generates a small test dataset with a high proportion of edge cases.

All data is synthetic, including the malformed lines and payloads. Values are drawn from small
pools so that ties, duplicates and exact boundary values for every threshold are frequent.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from lanewise import schemas
from tests.building import (
    make_message,
    make_reading,
    make_reading_line,
    segment,
    make_segment_line,
    write_table,
)

HOT_KEY = "H00000"
MEASURED_KEYS = [
    HOT_KEY,
    "",
    "B0001",
    "A000011",
    "Å00001",
    *(f"A0000{i}" for i in range(1, 8)),
]
REGISTERED_KEYS = [*MEASURED_KEYS, *(f"U{i:05d}" for i in range(25))]
UNREGISTERED_KEYS = ["a00001", " A00001", "Z99999"]

STREETS = [
    "Elm Road",
    "elm  road",
    " Elm\tRoad",
    "Åvej",
    "Åvej",
    "Øvej",
    "🚧vej",
    "ｖej",
    "",
    " ",
]
CITIES = ["Ashby", "Ashby", "ASHBY", "Birkø", "Birkå", ""]
POINTS = [(55.75 + row / 4, 10.0 + col / 4) for row in range(4) for col in range(3)]
EDGE_CASE_POINTS = [
    (None, 10.5),
    (nan, 10.5),
    (56.5, inf),
    (0.0, 0.0),
    (-0.0, 0.0),
    (91.0, 1e12),
]
ZONE_SIZES = [-0.25, 0.01, 0.25, 0.3, 0.6, 5, 40]

SPEEDS = [8.5, 19.5, 20.0, 25.0, 61.0]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, -1.0, 0.0, 900.0]
EDGE_CASE_FIELDS = [
    "",
    " 7 ",
    "\t8",
    "+007",
    "7.0",
    "5.",
    ".5",
    "2.5e+01",
    "NaN",
    "-INF",
    "1.0d",
    "1_0",
]
EDGE_CASE_FIELDS += [
    "0x10",
    "-1",
    "0",
    '"3,5"',
    "٣",
    "9223372036854775808",
    "2025-02-30T00:00:00",
]
LINE_SUFFIXES = [",", ",,x", ',fw="7"\\b/\t\x01\x7f', ",41°C 🚧", "\r"]

# Around a midweek midnight, the same time a week earlier, and a week boundary.
ARCHIVE_STARTS = [
    datetime(2025, 5, *day_and_time)
    for day_and_time in ((7, 23), (14, 23), (11, 23, 30))
]
STREAM_START = datetime(2025, 5, 18, 22, 30)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "readings": (schemas.READINGS_SCHEMA, generator.readings()),
        "segments": (schemas.SEGMENTS_SCHEMA, generator.segments()),
        "segment_edits": (schemas.SEGMENT_EDITS_SCHEMA, generator.edits()),
        "map_zones": (schemas.MAP_ZONES_SCHEMA, generator.zones()),
        "reading_lines": (schemas.READING_LINES_SCHEMA, generator.reading_lines()),
        "segment_lines": (schemas.SEGMENT_LINES_SCHEMA, generator.segment_lines()),
        "reading_messages": (schemas.MESSAGES_SCHEMA, generator.messages()),
    }
    for name, (schema, rows) in tables.items():
        generator.shuffle(rows)
        write_table(data_dir / f"{name}.parquet", schema, rows)


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.05):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self) -> str:
        return self.mostly(
            self.mostly(self.choice(MEASURED_KEYS), UNREGISTERED_KEYS), [HOT_KEY], 0.3
        )

    def readings(self) -> list[dict]:
        rows = []
        for _ in range(2500):
            key = self.key()
            edge_case_rate = 0.1 if key in (HOT_KEY, "A00002") else 0
            measured_at = self.choice(ARCHIVE_STARTS) + timedelta(
                minutes=5 * self.randrange(24)
            )
            measured_at += timedelta(
                seconds=self.mostly(0, [0.000001, 1.5, 299.999999], 0.3)
            )
            travel_seconds = self.randrange(30, 45) * (20.0 if key == "A00003" else 1.0)
            speed = 40.0 if key == "A00004" else self.mostly(50.0, SPEEDS, 0.6)
            rows.append(
                make_reading(
                    self.mostly(key, [None], 0.02),
                    reading_id=self.mostly(self.randrange(3000), [None, -5, 2**62]),
                    measured_at=self.mostly(measured_at, [None], 0.02),
                    avg_measured_time=self.mostly(
                        travel_seconds, EDGE_CASE_NUMBERS, edge_case_rate
                    ),
                    avg_speed=self.mostly(speed, EDGE_CASE_NUMBERS, edge_case_rate),
                    vehicle_count=self.mostly(self.randrange(1, 9), [None, 0, -1]),
                    device_id=self.mostly(self.randrange(60), [None]),
                    status=self.mostly("OK", [None, "", "DEGRADED"]),
                )
            )
        for step in range(150):
            measured_at = ARCHIVE_STARTS[0] + timedelta(minutes=50 * (step // 2))
            speed = self.mostly(33.0, [34.0, nan, None])
            rows.append(
                make_reading(
                    "A00005", measured_at=measured_at, avg_speed=speed, device_id=99
                )
            )
        return rows + self.sample(rows, 100)

    def segment(self, key: str) -> dict:
        start, end = (
            self.mostly(self.choice(POINTS), EDGE_CASE_POINTS, 0.1) for _ in range(2)
        )
        if key.startswith("U"):
            start, end = (
                self.mostly((58.0, float(self.randrange(22))), POINTS) for _ in range(2)
            )
        row = segment(key, self.choice(STREETS), self.choice(CITIES), start, end)
        row["street2"] = self.mostly(row["street1"], [*STREETS, None], 0.2)
        row["city2"] = self.mostly(row["city1"], [*CITIES, None], 0.25)
        return row

    def segments(self) -> list[dict]:
        keys = (
            REGISTERED_KEYS + MEASURED_KEYS[::2] + REGISTERED_KEYS[-4:] + [HOT_KEY] * 3
        )
        rows = [self.segment(key) for key in keys]
        return rows + self.sample(rows, 8)

    def edits(self) -> list[dict]:
        versions = {
            key: [self.segment(key) for _ in range(2)] for key in MEASURED_KEYS[:8]
        }
        rows = []
        for edit_id in range(150):
            key, removed = self.choice(list(versions)), self.random() < 0.2
            edited_at = STREAM_START + timedelta(
                minutes=self.choice([-600, *range(30, 400, 25)])
            )
            edited_at += timedelta(seconds=self.choice([0, 0, 0.000001, 10]))
            row = {"report_id": key} if removed else self.choice(versions[key])
            rows.append(
                {"edit_id": edit_id, "edited_at": edited_at, "removed": removed} | row
            )
        return rows

    def zones(self) -> list[tuple]:
        bounds = [
            (56.0, 57.0, 10.0, 11.0),
            (-inf, inf, -inf, inf),
            (-1e15, 1e15, -1e15, 1e15),
        ]
        for _ in range(40):
            (lat, lng), size = self.choice(POINTS), self.choice(ZONE_SIZES)
            bbox = (lat - size, lat + size, lng - size, lng + size)
            bounds.append([self.mostly(bound, [None, nan]) for bound in bbox])
        return [(i, self.choice(["Ward", None]), *box) for i, box in enumerate(bounds)]

    def line(self, measured_at: datetime) -> str:
        values = {
            "reading_id": self.randrange(2700, 3300),
            "measured_at": measured_at,
            "avg_measured_time": self.randrange(30, 700),
            "avg_speed": self.choice([8.5, 19.5, 20, 50, 61, 61]),
            "vehicle_count": self.randrange(9),
            "device_id": self.randrange(9),
            "median_measured_time": 60,
        }
        fuzzed_values = {
            name: self.mostly(value, EDGE_CASE_FIELDS, 0.02)
            for name, value in values.items()
        }
        line = make_reading_line(self.key(), **fuzzed_values) + self.mostly(
            "", LINE_SUFFIXES
        )
        return self.mostly(
            line, ["", line[:12], line[:30], "status,time,speed,,,,count,,id"], 0.04
        )

    def reading_lines(self) -> list[tuple]:
        file_names = [
            "a.csv",
            "a.csv",
            "B.csv",
            "ｚ.csv",
            "🚧.csv",
            "c.CSV",
            "a.csv.bak",
        ]
        rows = [
            (self.choice(file_names), 3 * i, self.line(STREAM_START))
            for i in range(600)
        ]
        return [
            *rows,
            ("blank.csv", 1, ""),
            ("unmatched.csv", 1, make_reading_line("Z99999")),
        ]

    def segment_lines(self) -> list[tuple]:
        lines = [
            make_segment_line(**row) + self.mostly("", LINE_SUFFIXES)
            for row in self.segments()
        ]
        lines += ["", "A00001,Elm Road,56.1", make_segment_line("N00001", lat1="n/a")]
        return [(2 * i, line) for i, line in enumerate(lines)]

    def messages(self) -> list[dict]:
        rows = []
        for _ in range(700):
            measured_at = STREAM_START + timedelta(minutes=5 * self.randrange(36))
            delay = self.mostly(
                self.choice([0, 9.999999, 10]), [-90.5, 1800, 1800.001, 5000], 0.1
            )
            line = self.line(measured_at + timedelta(seconds=self.mostly(0, [1, 299])))
            row = make_message(line, measured_at + timedelta(seconds=delay))
            valid_payload = row["payload"]
            edge_case_payloads = [
                json.dumps(line),
                json.dumps(line + "\n\n", ensure_ascii=False),
                line,
                None,
            ]
            edge_case_payloads += [
                "",
                '"',
                f" {valid_payload}",
                valid_payload[:-1],
                f"{valid_payload},{valid_payload}",
                '{"ping": 1}',
            ]
            rows.append(
                row | {"payload": self.mostly(valid_payload, edge_case_payloads, 0.1)}
            )
        rows += self.sample(rows, 60)
        rows.append(
            make_message(make_reading_line("Z99999"), STREAM_START - timedelta(hours=1))
        )
        return [
            row | {"msg_offset": i // 3, "topic_partition": i % 3}
            for i, row in enumerate(rows)
        ]
