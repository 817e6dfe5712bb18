import json
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from lanewise.jobs import replay as feeders
from lanewise.jobs.replay import PacedReplay, replay
from lanewise.plans.definitions import load_sql_definition
from lanewise.plans.ingest import replay_files_paced
from lanewise.plans.streams import replayed_file_statistics
from lanewise.sources.topics import FolderTopic, to_kafka_records
from tests.building import make_reading_lines_df
from tests.comparing import assert_matches_sql

FILES = {"a.csv": ["a1", "", "a3"], "b.csv": ["b1", "b1"]}


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


def read_lines_by_file(topic: FolderTopic) -> dict[str, list[str]]:
    """Return each file's lines in offset order, as a consumer of its partition would read them."""
    files, partitions = {}, {}
    for row in topic.read().orderBy("msg_offset").collect():
        assert row.msg_key is None
        assert (
            partitions.setdefault(row.file_name, row.topic_partition)
            == row.topic_partition
        )
        files.setdefault(row.file_name, []).append(
            json.loads(row.payload).removesuffix("\n")
        )
    return files


def test_second_replay_sends_only_new_lines_in_order(spark, topic, many_partitions):
    replay(make_reading_lines_df(spark, FILES | {"a.csv.bak": ["stale"]}), topic)
    updated_files = FILES | {"a.csv": [*FILES["a.csv"], *map(str, range(200))]}
    replay(make_reading_lines_df(spark, updated_files).repartition(3), topic)
    assert read_lines_by_file(topic) == updated_files


def test_paced_replay_respects_rate_limit_and_resumes_after_crash(
    spark, topic, output, saboteur
):
    producer = PacedReplay(spark, output, rate=2, pause_seconds=1)
    schedule = producer.stage(make_reading_lines_df(spark, FILES)).orderBy("send_no")
    assert [row.due_second for row in schedule.collect()] == [0, 0, 1, 2, 3]
    assert saboteur.stops(
        lambda: producer.release(topic), topic.path.rpartition("/")[0], 4
    )
    assert topic.read().count() == 2
    producer.release(topic)
    assert read_lines_by_file(topic) == FILES
    arrival_times = [
        row.arrived_at for row in topic.read().orderBy("msg_offset").collect()
    ]
    assert arrival_times == sorted(arrival_times)
    assert [len(list(batch)) for _, batch in groupby(arrival_times)] == [2, 1, 1, 1]


@pytest.mark.parametrize("name", ["full speed", "paced"])
def test_unchanged_appended_and_replaced_files_are_sent_once(
    spark, tmp_path, name, side_by_side
):
    def check(name: str) -> None:
        topic = FolderTopic(spark, f"{tmp_path}/{name}/topic")
        producer = PacedReplay(spark, f"{tmp_path}/{name}", rate=2, pause_seconds=0)
        all_files = {"a.csv": ["a1"], "b.csv": ["b1", "b2"], "c.csv": ["c1"]}
        for files in (
            {"b.csv": ["b1"]},
            all_files,
            all_files,
            all_files | {"a.csv": ["other"]},
        ):
            if name == "paced":
                producer.stage(make_reading_lines_df(spark, files))
                producer.release(topic)
            else:
                replay(make_reading_lines_df(spark, files), topic)
        assert read_lines_by_file(topic) == all_files | {"a.csv": ["a1", "other"]}

    side_by_side(check)


def test_replay_does_not_read_topic_after_successful_run(spark, topic, monkeypatch):
    replay(make_reading_lines_df(spark, FILES), topic)
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "read")
        replay(make_reading_lines_df(spark, FILES | {"c.csv": ["c1"]}), topic)
    assert read_lines_by_file(topic) == FILES | {"c.csv": ["c1"]}


def test_each_tick_reads_only_its_scheduled_chunk(spark, topic, output, monkeypatch):
    chunks = []
    monkeypatch.setattr(feeders, "MESSAGES_PER_CHUNK", 3)
    monkeypatch.setattr(
        FolderTopic, "send", lambda _, batch: chunks.append(batch.inputFiles())
    )
    producer = PacedReplay(spark, output, rate=3, pause_seconds=0)
    producer.stage(make_reading_lines_df(spark, FILES))
    producer.release(topic)
    assert [spark.read.parquet(*files).count() for files in chunks] == [3, 2]


def test_pause_between_files_delays_arrival_times(spark, topic):
    replay(
        make_reading_lines_df(spark, FILES | {"B.csv": ["first"]}),
        topic,
        pause_seconds=10,
    )
    arrival_times = dict(
        topic.read().select("file_name", "arrived_at").distinct().collect()
    )
    delays = {
        name: (time - arrival_times["B.csv"]).total_seconds()
        for name, time in arrival_times.items()
    }
    assert delays == {"B.csv": 0, "a.csv": 10, "b.csv": 20}


def test_kafka_records_are_partitioned_by_file_and_ordered(
    spark, topic, many_partitions
):
    files = {
        f"{name}.csv": [f"{name} {number}" for number in range(9)] for name in range(80)
    }
    replay(make_reading_lines_df(spark, files), topic, partitions=1)
    records = (
        to_kafka_records(topic.read()).select(spark_partition_id(), "value").collect()
    )
    sent_lines = {}
    for partition_id, value in records:
        line = json.loads(value).strip()
        sent_lines.setdefault((partition_id, f"{line.split()[0]}.csv"), []).append(line)
    assert len({partition_id for partition_id, _ in sent_lines}) == 8
    assert {name: lines for (_, name), lines in sent_lines.items()} == files


def test_schedule_is_continuous_across_file_pages(spark, awkward, monkeypatch):
    monkeypatch.setattr(feeders, "LINES_PER_PAGE", 20)
    assert_matches_sql(
        replay_files_paced(spark, awkward),
        load_sql_definition(replay_files_paced),
        awkward,
    )


def test_producer_and_consumer_resume_after_crash(spark, awkward, output, saboteur):
    def run():
        return replayed_file_statistics(spark, awkward, output)

    assert saboteur.stops(run, output, at_write=13)
    assert_matches_sql(run(), load_sql_definition(replayed_file_statistics), awkward)


def test_rejects_rate_below_one(spark, output):
    with pytest.raises(ValueError):
        PacedReplay(spark, output, rate=0)
