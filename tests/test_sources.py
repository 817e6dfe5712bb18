from datetime import datetime

import pytest

from lanewise.sources.text import SMALL_FILE_BYTES, read_text_lines
from lanewise.sources.topics import (
    TOPIC_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.building import make_df
from tests.comparing import assert_same_rows

LONG_FILE = [f"line {number}, å" * (number % 5) for number in range(1, 3000)]
FILES = {
    "long.csv": ("\n".join(LONG_FILE) + "\n", LONG_FILE),
    "no end+50%.csv": ("a\n\nb", ["a", "", "b"]),
    "windows å.csv": ("﻿a\r\nb\rc\r\n\r\n", ["a", "b", "c", ""]),
    "blank.csv": ("\n", [""]),
    "empty.csv": ("", []),
}


@pytest.mark.parametrize("small_file_bytes", [0, 100, SMALL_FILE_BYTES])
def test_line_numbers_match_for_whole_file_and_split_reads(
    spark, tmp_path, configure, small_file_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    for name, (text, _) in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (name, *line)
        for name, (_, lines) in FILES.items()
        for line in enumerate(lines, 1)
    ]
    assert_same_rows(read_text_lines(spark, str(tmp_path), small_file_bytes), expected)


def test_small_files_are_packed_into_few_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.minPartitionNum": "2"})
    for n in range(300):
        (tmp_path / f"{n}.csv").write_text("a\nb\n")
    original_conf = spark.conf.getAll
    lines = read_text_lines(spark, str(tmp_path))
    assert lines.count() == 600 and lines.rdd.getNumPartitions() <= 3
    assert lines.sparkSession is spark and spark.conf.getAll == original_conf


def test_open_topic_parses_uri(spark):
    assert open_topic(spark, "hdfs:///feed") == FolderTopic(spark, "hdfs:///feed")
    assert open_topic(spark, "kafka://a:1,b:2/feed") == KafkaTopic(
        spark, "a:1,b:2", "feed"
    )
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a:1")


def test_kafka_round_trip_preserves_order_and_source_metadata(spark):
    messages = [
        (offset, 2, None, None, f'"å{offset}"', "a.csv", offset + 1)
        for offset in (2, 0, 1)
    ]
    records = to_kafka_records(make_df(spark, TOPIC_SCHEMA, messages))
    # Simulate the metadata that a Kafka broker adds to incoming records.
    broker_records = records.coalesce(1).selectExpr(
        "partition",
        "headers",
        "binary(value) AS value",
        "binary(NULL) AS key",
        "monotonically_increasing_id() AS offset",
        "timestamp'2025-05-19 05:00:00.25Z' AS timestamp",
    )
    arrived_at = datetime(2025, 5, 19, 5, 0, 0, 250_000)
    assert_same_rows(
        from_kafka_records(broker_records),
        [(*row[:2], arrived_at, *row[3:]) for row in messages],
    )
