"""End-to-end pipeline run: replay readings to a topic consumed by both streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from lanewise.concurrency import run_concurrently
from lanewise.functions.clock import interval_start, seconds_between
from lanewise.jobs.learning import training_preview
from lanewise.jobs.replay import PAUSE_SECONDS, replay
from lanewise.scratch import materialize
from lanewise.sinks.keyed_store import KeyedStore
from lanewise.sources.topics import Topic
from lanewise.streaming.job import BATCH_SECONDS, Lookup
from lanewise.streaming.learning import TrainAndScore
from lanewise.streaming.legacy_tables import LegacyStatisticsWriter


def rehearse(
    reading_lines: DataFrame,
    segments: Lookup,
    topic: Topic,
    output: str,
    pause_seconds: int = PAUSE_SECONDS,
    store: KeyedStore | None = None,
) -> DataFrame:
    """Run the replay, statistics and scoring jobs, and return their metrics for each batch.

    Batches are identified by the seconds elapsed since the first batch. A preview of the training
    data and the model coefficients are printed before publishing starts. The consumers use separate
    tables and checkpoints, under `statistics` and `scoring`, so each receives every message and
    resumes independently.
    """
    spark = reading_lines.sparkSession
    stats_job = LegacyStatisticsWriter(
        spark, f"{output}/statistics", segments, store=store
    )
    scoring_job = TrainAndScore(spark, f"{output}/scoring", reading_lines)
    training_preview(reading_lines).show()
    scoring_job.model().coefficients(spark).show()
    replay(reading_lines, topic, pause_seconds=pause_seconds)
    run_concurrently(
        spark,
        lambda: stats_job.drain(topic.stream()),
        lambda: scoring_job.drain(topic.stream()),
    )

    batch_start = interval_start("arrived_at", BATCH_SECONDS).alias("batch_start")
    counts = materialize(
        topic.read().groupBy(batch_start).agg(count("*").alias("n_messages"))
    )
    score_aggs = count("*").alias("n_scored"), avg("prediction").alias("prediction_avg")
    elapsed = seconds_between(
        counts.agg(F.min("batch_start")).scalar(), "batch_start"
    ).cast("bigint")
    return (
        counts.join(stats_job.pair_counts(), "batch_start", "left")
        .join(
            scoring_job.scores().read().groupBy(batch_start).agg(*score_aggs),
            "batch_start",
            "left",
        )
        .select(
            elapsed.alias("batch_second"),
            "n_messages",
            "n_pairs",
            "n_scored",
            "prediction_avg",
        )
        .fillna(0, ["n_pairs", "n_scored"])
    )
