"""Test that streaming results are unaffected by message order, micro-batching and crashes."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise.plans import catalogue
from lanewise.plans.definitions import load_sql_definition
from tests.building import publish
from tests.comparing import assert_matches_sql

STREAMING_QUERIES = {
    name: query for name, query in catalogue().items() if "stream" in name
}
MESSAGES_FILE = "reading_messages.parquet"


def split_message_batches(data_dir: str) -> list[list[dict]]:
    """Split messages into three batches: earlier, later, and late arrivals from the whole range."""
    messages = (
        pq.read_table(f"{data_dir}/{MESSAGES_FILE}").sort_by("arrived_at").to_pylist()
    )
    late_messages = messages[::4]
    del messages[::4]
    return [
        messages[: len(messages) // 2],
        messages[len(messages) // 2 :],
        late_messages,
    ]


def copy_without_messages(source: str, target: Path) -> Path:
    return shutil.copytree(source, target, ignore=shutil.ignore_patterns(MESSAGES_FILE))


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_results_match_sql_after_crashes_in_each_batch(
    spark, name, awkward, tmp_path, saboteur, side_by_side
):
    def check(name: str) -> None:
        data_dir = copy_without_messages(awkward, tmp_path / name)
        output = f"{tmp_path}/output/{name}"
        run = partial(STREAMING_QUERIES[name], spark, str(data_dir), output)
        crashed = []
        for at_write, messages in zip((4, 4, 6), split_message_batches(awkward)):
            publish(data_dir / MESSAGES_FILE, messages)
            crashed.append(saboteur.stops(run, output, at_write, torn=True))
            crashed.append(saboteur.stops(run, output, at_write // 2))
            result = run()
        assert any(crashed)
        assert_matches_sql(
            result, load_sql_definition(STREAMING_QUERIES[name]), str(data_dir)
        )

    side_by_side(check)
