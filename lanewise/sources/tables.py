"""Readers for the traffic tables, each stored as `<name>.parquet` in one data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanewise import schemas
from lanewise.sources.topics import FolderTopic


@dataclass(frozen=True)
class Tables:
    """Reads each table with its declared schema to avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def readings(self) -> DataFrame:
        return self._read("readings", schemas.READINGS_SCHEMA)

    def segments(self) -> DataFrame:
        return self._read("segments", schemas.SEGMENTS_SCHEMA)

    def segment_edits(self) -> DataFrame:
        return self._read("segment_edits", schemas.SEGMENT_EDITS_SCHEMA)

    def map_zones(self) -> DataFrame:
        return self._read("map_zones", schemas.MAP_ZONES_SCHEMA)

    def reading_lines(self) -> DataFrame:
        return self._read("reading_lines", schemas.READING_LINES_SCHEMA)

    def segment_lines(self) -> DataFrame:
        return self._read("segment_lines", schemas.SEGMENT_LINES_SCHEMA)

    def messages(self) -> DataFrame:
        return self._topic().read()

    def message_stream(self) -> DataFrame:
        return self._topic().stream()

    def _topic(self) -> FolderTopic:
        return FolderTopic(self.spark, f"{self.folder}/reading_messages.parquet")

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", schema)


def read_table(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path).select(*schema)
