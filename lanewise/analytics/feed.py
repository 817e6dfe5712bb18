"""Validate the message feed against its source files and the segment register."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from lanewise.functions.clock import seconds_between
from lanewise.sources.formats import (
    READING_IDENTITY_FORMAT,
    READING_KEY_FORMAT,
    TIMED_READING_FORMAT,
    parse_legacy_messages,
    parse_lines,
    parse_messages,
    filter_valid,
)
from lanewise.sources.text import filter_csv_files

TOLERANCE_SECONDS = (0, 10, 30, 60, 300, 900, 1800, 3600, 7200)


def replay_reconciliation(reading_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count readings per segment that are in both sources, file-only, topic-only or resent."""

    def select_reading_keys(parsed: DataFrame, in_file: bool) -> DataFrame:
        return filter_valid(parsed).select(
            "report_id", "reading_id", lit(in_file).alias("filed")
        )

    in_file = col("filed")
    send_count = col("sent")
    return (
        select_reading_keys(
            parse_lines(filter_csv_files(reading_lines), READING_IDENTITY_FORMAT),
            in_file=True,
        )
        .unionByName(
            select_reading_keys(
                parse_messages(messages, READING_IDENTITY_FORMAT), in_file=False
            )
        )
        .groupBy("report_id", "reading_id")
        .agg(bool_or(in_file).alias("filed"), count_if(~in_file).alias("sent"))
        .groupBy("report_id")
        .agg(
            count_if(in_file & (send_count > 0)).alias("n_both"),
            count_if(send_count == 0).alias("n_file_only"),
            count_if(~in_file).alias("n_topic_only"),
            count_if(send_count > 1).alias("n_resent"),
        )
    )


def message_delay_profile(
    messages: DataFrame, tolerances: Sequence[int] = TOLERANCE_SECONDS
) -> DataFrame:
    """Count late-arriving readings per topic partition and delay tolerance.

    This shows how much data a job would exclude at a given lateness threshold.
    """
    delay = seconds_between("measured_at", "arrived_at").alias("delay")
    late_counts = (
        struct(
            lit(seconds).alias("tolerance"), count_if(col("delay") > seconds).alias("n")
        )
        for seconds in tolerances
    )
    return (
        filter_valid(parse_messages(messages, TIMED_READING_FORMAT))
        .select("topic_partition", delay)
        .groupBy("topic_partition")
        .agg(count("*").alias("n"), array(*late_counts).alias("late"))
        .select(
            "topic_partition", inline("late").alias("tolerance_seconds", "n_late"), "n"
        )
        .withColumn("share_late", col("n_late") / col("n"))
    )


def key_prefix_audit(messages: DataFrame, segments: DataFrame) -> DataFrame:
    """Report keys that legacy consumers parse differently and the effect on their messages.

    The effect is `misassigned` if the truncated key belongs to another segment, `lost` if only the
    full key is registered, and `none` otherwise.
    """
    legacy = filter_valid(parse_legacy_messages(messages, READING_KEY_FORMAT))
    with_both_keys = parse_messages(
        legacy.withColumnRenamed("report_id", "legacy_key"), READING_KEY_FORMAT
    )
    registered_keys = segments.select("report_id", lit(True)).distinct()
    effect = when(col("legacy_known"), "misassigned").when(col("known"), "lost")
    return (
        filter_valid(with_both_keys)
        .filter(col("report_id") != col("legacy_key"))
        .groupBy("report_id", "legacy_key")
        .agg(count("*").alias("n"))
        .join(registered_keys.toDF("report_id", "known"), "report_id", "left")
        .join(registered_keys.toDF("legacy_key", "legacy_known"), "legacy_key", "left")
        .select(
            "report_id", "legacy_key", "n", effect.otherwise("none").alias("effect")
        )
    )
