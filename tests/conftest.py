from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from lanewise.session import build_session
from lanewise.sources.topics import FolderTopic
from lanewise.streaming.job import StreamJob
from tests.awkward import write_edge_case_tables
from tests.building import publish
from tests.crashing import FaultInjector


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler, which isn't worth its cost for many tiny stages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large, fractional UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("lanewise tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Publish messages, run a streaming job until it has consumed them, and return its result."""

    def publish_and_drain(job: StreamJob, *messages: dict) -> DataFrame:
        publish(tmp_path / "topic", messages)
        return job.drain(FolderTopic(spark, f"{tmp_path}/topic").stream())

    return publish_and_drain


@pytest.fixture(scope="module")
def saboteur():
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield FaultInjector(monkeypatch)


@pytest.fixture(scope="module")
def _outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, _outcomes):
    """Run all selected cases of a test parametrised by `name` concurrently; report the current one.

    Small Spark jobs spend most of their time in planning, so several can share the cores.
    """

    def run(check: Callable[[str], None]) -> None:
        if request.function not in _outcomes:
            cases = (
                case
                for case in request.session.items
                if case.function is request.function
            )
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(os.cpu_count()) as pool:
                _outcomes[request.function] = {
                    name: pool.submit(check, name) for name in names
                }
        _outcomes[request.function][request.node.callspec.params["name"]].result()

    return run


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs stay partitioned like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory, awkward) -> str:
    """Return a data directory in which every table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward).iterdir():
        pq.write_table(pq.read_table(path).slice(0, 0), data_dir / path.name)
    return str(data_dir)
